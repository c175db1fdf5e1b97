WITH days AS (SELECT DISTINCT listener_id, play_date FROM plays WHERE play_date IS NOT NULL),
islands AS (
    SELECT listener_id, play_date,
           play_date - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY play_date) AS INTEGER) AS island
    FROM days
),
runs AS (
    SELECT listener_id, CAST(count(*) AS INTEGER) AS length, min(play_date) AS streak_start, max(play_date) AS streak_end
    FROM islands GROUP BY listener_id, island
)
SELECT listener_id, length AS longest_streak, streak_start, streak_end,
       CAST(sum(length) OVER (PARTITION BY listener_id) AS BIGINT) AS active_days
FROM runs
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY length DESC, streak_start) = 1
