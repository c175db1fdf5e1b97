WITH period AS (SELECT min(polled_at) AS lo, max(polled_at) AS hi FROM play_pages)
SELECT p.poll_id, p.listener_id, p.scheduled_for, p.polled_at
FROM polls p, period
WHERE p.status = 'ok' AND p.polled_at BETWEEN period.lo AND period.hi
  AND NOT EXISTS (SELECT 1 FROM play_pages g WHERE g.listener_id = p.listener_id AND g.polled_at = p.polled_at)
