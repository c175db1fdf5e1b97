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
page_counts AS (
    SELECT d.listener_id, d.polled_at,
           CAST(coalesce(len(d.items), 0) AS BIGINT) AS items,
           CAST(count(t.pos) FILTER (WHERE t.instant < d.polled_at - INTERVAL 24 HOUR) AS BIGINT) AS stale
    FROM distinct_pages d LEFT JOIN timed t ON t.listener_id = d.listener_id AND t.polled_at = d.polled_at
    GROUP BY d.listener_id, d.polled_at, d.items
),
play_rows AS (
    SELECT listener_id, polled_at, pos, (timezone('UTC', instant) - INTERVAL 7 HOUR) AS timestamp_id,
           track_name, popularity, track_id, album_id, artist_id
    FROM kept
),
album_rows AS (
    SELECT listener_id, polled_at, pos, album_id, album_name AS title,
           CASE WHEN regexp_full_match(release_date, '\d{4}(-\d{2}(-\d{2})?)?') AND left(release_date, 4) <> '0000' THEN TRY_CAST(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' WHEN 7 THEN release_date || '-01' ELSE release_date END AS DATE) END AS release_date, total_tracks AS track_count
    FROM kept
),
artist_rows AS (
    SELECT listener_id, polled_at, pos, artist_id, artist_name AS name, artist_url AS url FROM kept
),
dedup_albums AS (
    SELECT album_id, title, release_date, track_count FROM album_rows WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY polled_at, listener_id, pos) = 1
),
dedup_artists AS (
    SELECT artist_id, name, url FROM artist_rows WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY polled_at, listener_id, pos) = 1
),
dedup_plays AS (
    SELECT listener_id, timestamp_id, track_name, popularity, track_id, album_id, artist_id, polled_at
    FROM play_rows WHERE timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY polled_at, pos) = 1
),
play_checks AS (
    SELECT 'not_empty' AS check_name, 'notice' AS severity,
           CAST(count(*) FILTER (WHERE items - stale = 0) AS BIGINT) AS violations, 1 AS ord FROM page_counts
    UNION ALL
    SELECT 'unique_key', 'error', CAST(count(*) AS BIGINT), 2
    FROM (SELECT 1 FROM kept WHERE instant IS NOT NULL GROUP BY listener_id, polled_at, instant HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_nulls', 'error', CAST(count(*) FILTER (WHERE timestamp_id IS NULL OR track_name IS NULL
           OR popularity IS NULL OR track_id IS NULL OR album_id IS NULL OR artist_id IS NULL) AS BIGINT), 3
    FROM play_rows
    UNION ALL
    SELECT 'freshness', 'error', CAST(count(*) FILTER (WHERE instant < polled_at - INTERVAL 24 HOUR) AS BIGINT), 4
    FROM kept
    UNION ALL
    SELECT 'page_cap', 'warning', CAST(count(*) FILTER (WHERE items - stale >= 50) AS BIGINT), 5 FROM page_counts
    UNION ALL
    SELECT 'column_limits', 'error', CAST(count(*) FILTER (WHERE length(track_id) > 22 OR length(album_id) > 22
           OR length(artist_id) > 22 OR popularity NOT BETWEEN -32768 AND 32767) AS BIGINT), 6
    FROM play_rows
),
album_checks AS (
    SELECT 'unique_key' AS check_name, 'error' AS severity, CAST(count(*) AS BIGINT) AS violations, 1 AS ord
    FROM (SELECT 1 FROM dedup_albums GROUP BY album_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_nulls', 'error', CAST(count(*) FILTER (WHERE album_id IS NULL OR title IS NULL OR release_date IS NULL OR track_count IS NULL) AS BIGINT), 2 FROM dedup_albums
    UNION ALL
    SELECT 'column_limits', 'error', CAST(count(*) FILTER (WHERE length(album_id) > 22 OR track_count NOT BETWEEN -32768 AND 32767) AS BIGINT), 3 FROM dedup_albums
),
artist_checks AS (
    SELECT 'unique_key' AS check_name, 'error' AS severity, CAST(count(*) AS BIGINT) AS violations, 1 AS ord
    FROM (SELECT 1 FROM dedup_artists GROUP BY artist_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_nulls', 'error', CAST(count(*) FILTER (WHERE artist_id IS NULL OR name IS NULL OR url IS NULL) AS BIGINT), 2 FROM dedup_artists
    UNION ALL
    SELECT 'column_limits', 'error', CAST(count(*) FILTER (WHERE length(artist_id) > 22) AS BIGINT), 3 FROM dedup_artists
),
status AS (
    SELECT CASE WHEN (SELECT count(*) FROM play_checks WHERE severity = 'error' AND violations > 0)
                   + (SELECT count(*) FROM album_checks WHERE violations > 0)
                   + (SELECT count(*) FROM artist_checks WHERE violations > 0) > 0 THEN 'rejected'
                WHEN (SELECT count(*) FROM kept) = 0 THEN 'empty' ELSE 'loaded' END AS status
)
SELECT 'plays' AS table_name, status,
       CASE WHEN status = 'loaded' THEN (SELECT count(*) FROM dedup_plays d WHERE NOT EXISTS (
           SELECT 1 FROM plays p WHERE p.listener_id = d.listener_id AND p.timestamp_id = d.timestamp_id)) ELSE 0 END
       AS appended FROM status
UNION ALL
SELECT 'albums', status, CASE WHEN status = 'loaded' THEN (SELECT count(*) FROM dedup_albums d WHERE NOT EXISTS (
           SELECT 1 FROM albums a WHERE a.album_id = d.album_id)) ELSE 0 END FROM status
UNION ALL
SELECT 'artists', status, CASE WHEN status = 'loaded' THEN (SELECT count(*) FROM dedup_artists d WHERE NOT EXISTS (
           SELECT 1 FROM artists a WHERE a.artist_id = d.artist_id)) ELSE 0 END FROM status
