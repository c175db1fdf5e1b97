WITH counts AS (
    SELECT album_id, CAST(max(track_count) AS INTEGER) AS track_count FROM albums GROUP BY album_id
    HAVING max(track_count) > 0
),
played AS (
    SELECT listener_id, album_id, count(DISTINCT track_id) AS tracks_played FROM plays
    WHERE album_id IS NOT NULL GROUP BY ALL
)
SELECT p.listener_id, p.album_id, p.tracks_played, c.track_count, p.tracks_played / c.track_count AS completion
FROM played p JOIN counts c ON c.album_id = p.album_id
