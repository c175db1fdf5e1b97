SELECT listener_id, timestamp_id, track_name, popularity, track_id, album_id, artist_id, date_time_inserted, play_date
FROM plays
QUALIFY row_number() OVER (
    PARTITION BY listener_id, timestamp_id
    ORDER BY date_time_inserted NULLS LAST, track_id NULLS LAST, track_name NULLS LAST, album_id NULLS LAST,
             artist_id NULLS LAST, popularity NULLS LAST, play_date NULLS LAST
) = 1
