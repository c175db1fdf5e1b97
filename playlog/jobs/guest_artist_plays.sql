WITH distinct_pages AS (
    SELECT listener_id, polled_at, arg_min(items, landed_at) AS items
    FROM play_pages GROUP BY listener_id, polled_at
),
items AS (
    SELECT listener_id, polled_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM distinct_pages
),
timed AS (
    SELECT listener_id, polled_at, pos, item.track.artists AS artists,
           CASE WHEN regexp_full_match(item.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(item.played_at AS TIMESTAMPTZ) END AS instant
    FROM items
),
played AS (
    SELECT listener_id, instant, artists FROM timed WHERE instant IS NOT NULL AND len(artists) > 0
    QUALIFY row_number() OVER (PARTITION BY listener_id, instant ORDER BY polled_at, pos) = 1
),
named AS (
    SELECT listener_id, instant, artists[1].id AS lead, unnest(artists).id AS artist_id FROM played
),
each AS (
    SELECT DISTINCT listener_id, instant, artist_id, coalesce(lead = artist_id, false) AS leads FROM named WHERE artist_id IS NOT NULL
)
SELECT artist_id, count(*) FILTER (WHERE leads) AS lead_plays, count(*) FILTER (WHERE NOT leads) AS guest_plays,
       count(DISTINCT listener_id) AS listeners, count(*) FILTER (WHERE NOT leads) / count(*) AS guest_share
FROM each GROUP BY artist_id
