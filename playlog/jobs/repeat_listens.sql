WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
ordered AS (
    SELECT *, lag(track_id) OVER (PARTITION BY listener_id ORDER BY timestamp_id) AS prev_track,
              row_number() OVER (PARTITION BY listener_id ORDER BY timestamp_id) AS n
    FROM distinct_plays
),
runs AS (
    SELECT *, max(CASE WHEN n = 1 OR prev_track IS DISTINCT FROM track_id THEN timestamp_id END)
              OVER (PARTITION BY listener_id ORDER BY timestamp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS run_start
    FROM ordered
)
SELECT listener_id, any_value(track_id) AS track_id, run_start, max(timestamp_id) AS run_end, count(*) AS run_length
FROM runs GROUP BY listener_id, run_start HAVING count(*) >= 2
