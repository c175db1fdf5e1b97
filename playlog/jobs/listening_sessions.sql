WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
ordered AS (
    SELECT *, lag(timestamp_id) OVER (PARTITION BY listener_id ORDER BY timestamp_id) AS prev_ts
    FROM distinct_plays
),
sessionized AS (
    SELECT *, max(CASE WHEN prev_ts IS NULL OR timestamp_id - prev_ts > INTERVAL 30 MINUTE THEN timestamp_id END)
              OVER (PARTITION BY listener_id ORDER BY timestamp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session_start
    FROM ordered
)
SELECT listener_id, session_start, max(timestamp_id) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks
FROM sessionized GROUP BY listener_id, session_start
