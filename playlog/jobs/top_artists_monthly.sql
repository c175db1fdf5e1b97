WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
per AS (
    SELECT CAST(date_trunc('month', play_date) AS DATE) AS month, artist_id, count(*) AS plays,
           count(DISTINCT listener_id) AS listeners
    FROM distinct_plays WHERE artist_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY plays DESC) AS INTEGER) AS rank FROM per
),
names AS (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id)
SELECT r.month, r.artist_id, n.name, r.plays, r.listeners, r.rank
FROM ranked r LEFT JOIN names n ON n.artist_id = r.artist_id WHERE r.rank <= 20
