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
),
st AS (
    SELECT DISTINCT listener_id, session_start, track_id FROM sessionized WHERE track_id IS NOT NULL
)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS sessions, count(DISTINCT a.listener_id) AS listeners
FROM st a JOIN st b ON a.listener_id = b.listener_id AND a.session_start = b.session_start AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id HAVING count(*) >= 5
