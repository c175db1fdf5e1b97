WITH firsts AS (
    SELECT listener_id, polled_at, min(landed_at) AS landed_at FROM play_pages GROUP BY listener_id, polled_at
)
SELECT p.listener_id, p.polled_at, p.landed_at, count(*) AS overtaken_by,
       CAST(floor((epoch_us(p.landed_at) - epoch_us(p.polled_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM firsts p JOIN firsts q ON q.listener_id = p.listener_id AND q.polled_at > p.polled_at AND q.landed_at < p.landed_at
GROUP BY p.listener_id, p.polled_at, p.landed_at
