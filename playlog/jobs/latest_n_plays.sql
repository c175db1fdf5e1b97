WITH dp AS (
    SELECT listener_id, timestamp_id, min(track_id) AS track_id FROM plays
    WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT p.poll_id, p.requested_limit,
           row_number() OVER (PARTITION BY p.poll_id ORDER BY d.timestamp_id DESC) AS rank,
           d.timestamp_id, d.track_id
    FROM polls p JOIN dp d ON d.listener_id = p.listener_id
     AND timezone('UTC', p.polled_at) > d.timestamp_id + INTERVAL 7 HOUR
    WHERE p.status = 'ok'
)
SELECT poll_id, CAST(rank AS INTEGER) AS rank, timestamp_id, track_id FROM ranked WHERE rank <= requested_limit
