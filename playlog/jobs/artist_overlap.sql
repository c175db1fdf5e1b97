WITH aud AS (
    SELECT DISTINCT artist_id, listener_id FROM plays WHERE artist_id IS NOT NULL AND listener_id IS NOT NULL
),
sizes AS (SELECT artist_id, count(*) AS n FROM aud GROUP BY artist_id HAVING count(*) >= 5),
shared AS (
    SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared
    FROM aud a JOIN aud b ON a.listener_id = b.listener_id AND a.artist_id < b.artist_id
    WHERE a.artist_id IN (SELECT artist_id FROM sizes) AND b.artist_id IN (SELECT artist_id FROM sizes)
    GROUP BY ALL
)
SELECT s.artist_a, s.artist_b, s.shared, s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN sizes x ON x.artist_id = s.artist_a JOIN sizes y ON y.artist_id = s.artist_b
WHERE s.shared / (x.n + y.n - s.shared) >= 0.3
