WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
)
SELECT listener_id, artist_id, min(timestamp_id) AS first_played, arg_min(track_id, timestamp_id) AS first_track_id,
       count(*) AS plays, count(DISTINCT play_date) AS days
FROM distinct_plays WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
