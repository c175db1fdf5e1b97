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
)
SELECT track_id, CAST(timezone('UTC', polled_at) AS DATE) AS day, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, count(*) AS items, count(DISTINCT (listener_id, polled_at)) AS pages
FROM items WHERE track_id IS NOT NULL AND popularity BETWEEN 0 AND 100 GROUP BY ALL
