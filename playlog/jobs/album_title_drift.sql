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
stored AS (
    SELECT DISTINCT album_id, title AS stored_title FROM albums WHERE album_id IS NOT NULL AND title IS NOT NULL
),
seen AS (
    SELECT album_id, album_name AS page_title, min(polled_at) AS first_seen,
           count(DISTINCT (listener_id, polled_at)) AS pages
    FROM items WHERE album_name IS NOT NULL AND album_id IS NOT NULL GROUP BY ALL
)
SELECT s.album_id, s.stored_title, p.page_title, p.first_seen, p.pages, lower(s.stored_title) = lower(p.page_title) AS case_only
FROM stored s JOIN seen p ON p.album_id = s.album_id WHERE p.page_title <> s.stored_title
