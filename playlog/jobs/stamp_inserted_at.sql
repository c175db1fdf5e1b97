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
play_rows AS (
    SELECT listener_id, polled_at, pos, (timezone('UTC', instant) - INTERVAL 7 HOUR) AS timestamp_id,
           track_name, popularity, track_id, album_id, artist_id
    FROM kept
),
dedup_plays AS (
    SELECT listener_id, timestamp_id, track_name, popularity, track_id, album_id, artist_id, polled_at
    FROM play_rows WHERE timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY polled_at, pos) = 1
)
SELECT d.listener_id, d.timestamp_id, d.track_name, TRY_CAST(d.popularity AS SMALLINT) AS popularity,
       d.track_id, d.album_id, d.artist_id,
       TIMESTAMP '2024-04-02 17:00:00' AS date_time_inserted, CAST(d.timestamp_id AS DATE) AS play_date
FROM dedup_plays d
WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = d.listener_id AND p.timestamp_id = d.timestamp_id)
