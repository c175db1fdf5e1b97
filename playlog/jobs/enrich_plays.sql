WITH album_one AS (
    SELECT album_id, title, release_date FROM albums
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY title NULLS LAST, release_date NULLS LAST) = 1
),
artist_one AS (
    SELECT artist_id, name FROM artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name NULLS LAST) = 1
),
p AS (SELECT DISTINCT * FROM plays)
SELECT p.listener_id, p.timestamp_id, p.play_date, p.track_id, p.track_name, p.popularity, p.album_id,
       a.title AS album_title, a.release_date, p.artist_id, r.name AS artist_name
FROM p LEFT JOIN album_one a ON a.album_id = p.album_id LEFT JOIN artist_one r ON r.artist_id = p.artist_id
