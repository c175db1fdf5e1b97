SELECT listener_id, polled_at, count(*) AS copies, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT coalesce(CAST(items AS VARCHAR), '<null>')) = 1 AS same_items
FROM play_pages GROUP BY listener_id, polled_at HAVING count(*) > 1
