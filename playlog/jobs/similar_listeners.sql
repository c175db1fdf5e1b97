WITH tr AS (
    SELECT DISTINCT listener_id, track_id FROM plays WHERE listener_id IS NOT NULL AND track_id IS NOT NULL
),
sizes AS (SELECT listener_id, count(*) AS n FROM tr GROUP BY listener_id),
shared AS (
    SELECT a.listener_id AS l, b.listener_id AS m, count(*) AS shared
    FROM tr a JOIN tr b ON a.track_id = b.track_id AND a.listener_id <> b.listener_id GROUP BY ALL
),
sim AS (
    SELECT s.l, s.m, s.shared / (x.n + y.n - s.shared) AS similarity
    FROM shared s JOIN sizes x ON x.listener_id = s.l JOIN sizes y ON y.listener_id = s.m
)
SELECT l AS listener_id, m AS neighbour_id, similarity,
       CAST(row_number() OVER (PARTITION BY l ORDER BY similarity DESC, m) AS INTEGER) AS rank
FROM sim WHERE similarity >= 0.1
QUALIFY rank <= 5
