SELECT DISTINCT listener_id, timestamp_id FROM plays
WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
