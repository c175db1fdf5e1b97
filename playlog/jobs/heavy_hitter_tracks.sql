WITH total AS (SELECT count(*) AS n FROM plays)
SELECT track_id, CAST(count(*) AS DOUBLE) AS est_plays, count(*) / any_value(total.n) AS est_share
FROM plays, total WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) >= 0.01 * any_value(total.n)
