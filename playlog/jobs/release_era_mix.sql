WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
release AS (SELECT album_id, min(release_date) AS release_date FROM albums GROUP BY album_id),
per AS (
    SELECT p.listener_id, CAST(floor(year(r.release_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS plays
    FROM distinct_plays p LEFT JOIN release r ON r.album_id = p.album_id GROUP BY ALL
)
SELECT listener_id, decade, plays, plays / sum(plays) OVER (PARTITION BY listener_id) AS share FROM per
