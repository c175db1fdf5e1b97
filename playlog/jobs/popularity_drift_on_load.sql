WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
items AS (
    SELECT listener_id, polled_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM distinct_pages
),
shown AS (
    SELECT item.track.id AS track_id, CAST((polled_at AT TIME ZONE 'UTC') - INTERVAL 7 HOUR AS DATE) AS play_date, item.track.popularity AS shown
    FROM items WHERE item.track.id IS NOT NULL AND item.track.popularity BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY track_id, play_date ORDER BY polled_at, listener_id, pos) = 1
),
stored AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id, popularity NULLS LAST) = 1
),
compared AS (
    SELECT s.play_date, CASE WHEN s.popularity BETWEEN 0 AND 100 THEN s.popularity - p.shown END AS error
    FROM stored s LEFT JOIN shown p USING (track_id, play_date)
)
SELECT play_date, count(*) AS plays, count(error) AS compared, count(*) FILTER (WHERE error <> 0) AS changed,
       avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error, CAST(max(abs(error)) AS INTEGER) AS max_abs_error
FROM compared GROUP BY play_date
