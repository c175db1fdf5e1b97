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
           items[pos + 1].track.popularity AS popularity,
           items[pos + 1].track.album.id AS album_id,
           items[pos + 1].track.album.name AS album_name,
           items[pos + 1].track.artists[1].id AS artist_id,
           items[pos + 1].track.artists[1].name AS artist_name
    FROM positions
),
per_name AS (
    SELECT artist_id, artist_name, count(*) AS n FROM items WHERE artist_id IS NOT NULL GROUP BY ALL
),
page_names AS (
    SELECT artist_id,
           arg_min(artist_name, (-n, artist_name)) FILTER (WHERE artist_name IS NOT NULL) AS page_name,
           CAST(sum(n) AS BIGINT) AS items
    FROM per_name GROUP BY artist_id
),
stored AS (SELECT DISTINCT artist_id, name AS stored_name FROM artists WHERE artist_id IS NOT NULL)
SELECT s.artist_id, s.stored_name, p.page_name, p.items, coalesce(s.stored_name = 'Various Artists', false) AS various
FROM stored s JOIN page_names p ON p.artist_id = s.artist_id
WHERE p.page_name IS NOT NULL AND s.stored_name IS DISTINCT FROM p.page_name
