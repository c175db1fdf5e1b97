WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
positions AS (
    SELECT listener_id, polled_at, items, unnest(range(len(items))) AS pos
    FROM distinct_pages WHERE items IS NOT NULL
),
items AS (
    SELECT listener_id, polled_at, CAST(pos AS INTEGER) AS pos,
           items[pos + 1].played_at AS played_at,
           items[pos + 1].track.id AS track_id,
           items[pos + 1].track.name AS track_name,
           items[pos + 1].track.popularity AS popularity,
           items[pos + 1].track.album.id AS album_id,
           items[pos + 1].track.album.name AS album_name,
           items[pos + 1].track.album.release_date AS release_date,
           items[pos + 1].track.album.total_tracks AS total_tracks,
           items[pos + 1].track.artists[1].id AS artist_id,
           items[pos + 1].track.artists[1].name AS artist_name,
           items[pos + 1].track.artists[1].external_urls.web AS artist_url,
           items[pos + 1].track.album.artists[1].name AS album_artist_name
    FROM positions
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(played_at AS TIMESTAMPTZ) END AS instant FROM items
),
kept AS (
    SELECT * FROM timed WHERE instant IS NULL OR instant >= polled_at - INTERVAL 24 HOUR
),
album_rows AS (
    SELECT listener_id, polled_at, pos, album_id, album_name AS title,
           CASE WHEN regexp_full_match(release_date, '\d{4}(-\d{2}(-\d{2})?)?') AND left(release_date, 4) <> '0000' THEN TRY_CAST(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' WHEN 7 THEN release_date || '-01' ELSE release_date END AS DATE) END AS release_date, total_tracks AS track_count
    FROM kept
),
dedup_albums AS (
    SELECT album_id, title, release_date, track_count FROM album_rows WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY polled_at, listener_id, pos) = 1
)
SELECT album_id, title, release_date, track_count FROM albums
UNION ALL
SELECT d.album_id, d.title, d.release_date, TRY_CAST(d.track_count AS SMALLINT)
FROM dedup_albums d WHERE NOT EXISTS (SELECT 1 FROM albums a WHERE a.album_id = d.album_id)
