WITH keys AS (
    SELECT listener_id, timestamp_id, album_id, artist_id FROM plays
    WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, timestamp_id ORDER BY album_id, artist_id) = 1
),
flagged AS (
    SELECT k.*, NOT EXISTS (SELECT 1 FROM albums a WHERE a.album_id = k.album_id) AS missing_album,
           NOT EXISTS (SELECT 1 FROM artists r WHERE r.artist_id = k.artist_id) AS missing_artist
    FROM keys k
)
SELECT * FROM flagged WHERE missing_album OR missing_artist
