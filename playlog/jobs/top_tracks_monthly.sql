WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
per AS (
    SELECT listener_id, CAST(date_trunc('month', play_date) AS DATE) AS month, track_id, count(*) AS plays
    FROM distinct_plays GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY listener_id, month ORDER BY plays DESC) AS INTEGER) AS rank FROM per
)
SELECT listener_id, month, track_id, plays, rank FROM ranked WHERE rank <= 10
