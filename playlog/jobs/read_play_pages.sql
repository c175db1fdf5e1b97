SELECT listener_id, polled_at, landed_at, CAST(len(items) AS INTEGER) AS item_count
FROM play_pages
