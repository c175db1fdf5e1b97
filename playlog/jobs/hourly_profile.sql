WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
per AS (
    SELECT listener_id, CAST(hour(timestamp_id) AS INTEGER) AS hour, count(*) AS plays FROM distinct_plays GROUP BY ALL
)
SELECT listener_id, hour, plays, plays / sum(plays) OVER (PARTITION BY listener_id) AS share FROM per
