WITH slots AS (
    SELECT listener_id, scheduled_for, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS ok
    FROM polls GROUP BY listener_id, scheduled_for
)
SELECT CAST(timezone('UTC', scheduled_for) AS DATE) AS day, CAST(sum(n) AS BIGINT) AS requests,
       CAST(sum(ok) AS BIGINT) AS ok, CAST(sum(n) - sum(ok) AS BIGINT) AS failed,
       CAST(sum(n - 1) AS BIGINT) AS retries,
       count(DISTINCT listener_id) FILTER (WHERE ok > 0) AS listeners,
       CAST(count(*) FILTER (WHERE ok = 0) AS BIGINT) AS unserved_slots
FROM slots GROUP BY ALL
