WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
pages AS (
    SELECT listener_id, polled_at, CAST(len(items) AS INTEGER) AS item_count,
           list_min(list_transform(coalesce(items, []), lambda x: CASE WHEN regexp_full_match(x.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(x.played_at AS TIMESTAMPTZ) END)) AS oldest_played
    FROM distinct_pages
),
prev AS (
    SELECT g.listener_id, g.polled_at, max(p.polled_at) AS previous_polled_at
    FROM pages g LEFT JOIN polls p ON p.listener_id = g.listener_id AND p.status = 'ok' AND p.polled_at < g.polled_at
    GROUP BY g.listener_id, g.polled_at
),
own AS (
    SELECT listener_id, polled_at, arg_max(requested_limit, (status = 'ok', poll_id)) AS requested_limit
    FROM polls GROUP BY listener_id, polled_at
)
SELECT g.listener_id, g.polled_at, v.previous_polled_at, g.item_count, g.oldest_played,
       coalesce(coalesce(g.item_count, 0) >= coalesce(o.requested_limit, 50) AND v.previous_polled_at IS NOT NULL
                AND g.oldest_played > v.previous_polled_at, false) AS gap
FROM pages g JOIN prev v USING (listener_id, polled_at) LEFT JOIN own o USING (listener_id, polled_at)
