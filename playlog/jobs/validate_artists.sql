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
artist_rows AS (
    SELECT listener_id, polled_at, pos, artist_id, artist_name AS name, artist_url AS url FROM kept
),
dedup_artists AS (
    SELECT artist_id, name, url FROM artist_rows WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY polled_at, listener_id, pos) = 1
),
artist_checks AS (
    SELECT 'unique_key' AS check_name, 'error' AS severity, CAST(count(*) AS BIGINT) AS violations, 1 AS ord
    FROM (SELECT 1 FROM dedup_artists GROUP BY artist_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_nulls', 'error', CAST(count(*) FILTER (WHERE artist_id IS NULL OR name IS NULL OR url IS NULL) AS BIGINT), 2 FROM dedup_artists
    UNION ALL
    SELECT 'column_limits', 'error', CAST(count(*) FILTER (WHERE length(artist_id) > 22) AS BIGINT), 3 FROM dedup_artists
)
SELECT 'artists' AS table_name, check_name, severity, violations,
       CASE WHEN (SELECT count(*) FROM artist_checks WHERE severity = 'error' AND violations > 0) > 0 THEN 'fail'
            ELSE 'pass' END AS verdict,
       (SELECT arg_min(check_name, ord) FROM artist_checks WHERE severity = 'error' AND violations > 0) AS first_error
FROM artist_checks
