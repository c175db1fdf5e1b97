WITH distinct_plays AS (
    SELECT * FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY date_time_inserted, track_id) = 1
),
totals AS (
    SELECT listener_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
           count(DISTINCT artist_id) AS distinct_artists, min(timestamp_id) AS first_play, max(timestamp_id) AS last_play
    FROM distinct_plays GROUP BY listener_id
),
tracks AS (
    SELECT listener_id, track_id, count(*) AS n FROM distinct_plays WHERE track_id IS NOT NULL
    GROUP BY listener_id, track_id
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) = 1
),
artists_top AS (
    SELECT listener_id, artist_id FROM distinct_plays WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id) = 1
),
busiest AS (
    SELECT listener_id, play_date, count(*) AS n FROM distinct_plays WHERE play_date IS NOT NULL
    GROUP BY listener_id, play_date
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, play_date) = 1
)
SELECT t.listener_id, t.plays, t.distinct_tracks, t.distinct_artists, k.track_id AS top_track_id,
       k.n AS top_track_plays, a.artist_id AS top_artist_id, b.play_date AS busiest_date, b.n AS busiest_date_plays,
       t.first_play, t.last_play
FROM totals t LEFT JOIN tracks k USING (listener_id) LEFT JOIN artists_top a USING (listener_id)
LEFT JOIN busiest b USING (listener_id)
