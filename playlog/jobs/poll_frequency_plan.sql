WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
texts AS (
    SELECT listener_id, unnest(items).played_at AS played_at FROM distinct_pages
),
known AS (
    SELECT listener_id, (timestamp_id + INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AS instant FROM plays
    UNION
    SELECT listener_id, CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(played_at AS TIMESTAMPTZ) END
    FROM texts
),
gaps AS (
    SELECT listener_id, epoch_us(lead(instant, 50) OVER (PARTITION BY listener_id ORDER BY instant)) - epoch_us(instant) AS gap
    FROM known WHERE instant IS NOT NULL
)
SELECT listener_id, count(*) AS plays, min(gap) // 1000000 AS tightest_seconds,
       coalesce((86400000000 + min(gap) - 1) // min(gap), 1) AS polls_per_day
FROM gaps GROUP BY listener_id
