WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
)
SELECT listener_id, play_date, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT artist_id) AS distinct_artists, min(timestamp_id) AS first_play, max(timestamp_id) AS last_play
FROM distinct_plays GROUP BY listener_id, play_date
