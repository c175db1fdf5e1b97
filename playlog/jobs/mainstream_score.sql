WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
)
SELECT listener_id, CAST(date_trunc('month', play_date) AS DATE) AS month, count(*) AS plays,
       count(popularity) AS rated_plays, avg(popularity) AS avg_popularity
FROM distinct_plays GROUP BY ALL
