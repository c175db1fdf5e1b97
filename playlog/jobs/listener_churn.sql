WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
pages AS (
    SELECT listener_id, polled_at, items, CAST(date_trunc('week', polled_at AT TIME ZONE 'UTC') AS DATE) AS week FROM distinct_pages
),
texts AS (
    SELECT listener_id, week, polled_at, unnest(items).played_at AS played_at FROM pages
),
plays AS (
    SELECT listener_id, week, polled_at,
           CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(played_at AS TIMESTAMPTZ) END AS instant
    FROM texts
),
per_week AS (
    SELECT listener_id, week, count(DISTINCT instant) FILTER (WHERE instant >= polled_at - INTERVAL 24 HOUR) AS new_plays,
           max(instant) AS last_played
    FROM plays GROUP BY listener_id, week
),
ok AS (
    SELECT listener_id, CAST(date_trunc('week', polled_at AT TIME ZONE 'UTC') AS DATE) AS week, count(*) AS ok_polls
    FROM polls WHERE status = 'ok' GROUP BY ALL
)
SELECT p.listener_id, p.week, coalesce(any_value(ok_polls), 0) AS ok_polls, count(*) AS pages,
       coalesce(any_value(new_plays), 0) AS new_plays, any_value(last_played) AS last_played,
       coalesce(any_value(ok_polls), 0) > 0 AND coalesce(any_value(new_plays), 0) = 0 AND any_value(last_played) IS NOT NULL AS churned
FROM pages p LEFT JOIN per_week USING (listener_id, week) LEFT JOIN ok USING (listener_id, week)
GROUP BY p.listener_id, p.week
