SELECT 'plays' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT listener_id, timestamp_id FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL)) AS distinct_keys,
       CAST(count(*) FILTER (WHERE NOT (listener_id IS NOT NULL AND timestamp_id IS NOT NULL)) AS BIGINT) AS null_keys,
       (SELECT count(*) FROM (SELECT listener_id, timestamp_id FROM plays WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL GROUP BY listener_id, timestamp_id HAVING count(*) > 1)) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS BIGINT) AS exact_copies,
       (SELECT count(*) FROM (SELECT listener_id, timestamp_id FROM (SELECT DISTINCT * FROM plays) WHERE listener_id IS NOT NULL AND timestamp_id IS NOT NULL
                             GROUP BY listener_id, timestamp_id HAVING count(*) > 1)) AS conflicting_keys
FROM plays
UNION ALL
SELECT 'albums' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT album_id FROM albums WHERE album_id IS NOT NULL)) AS distinct_keys,
       CAST(count(*) FILTER (WHERE NOT (album_id IS NOT NULL)) AS BIGINT) AS null_keys,
       (SELECT count(*) FROM (SELECT album_id FROM albums WHERE album_id IS NOT NULL GROUP BY album_id HAVING count(*) > 1)) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM albums)) AS BIGINT) AS exact_copies,
       (SELECT count(*) FROM (SELECT album_id FROM (SELECT DISTINCT * FROM albums) WHERE album_id IS NOT NULL
                             GROUP BY album_id HAVING count(*) > 1)) AS conflicting_keys
FROM albums
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT artist_id FROM artists WHERE artist_id IS NOT NULL)) AS distinct_keys,
       CAST(count(*) FILTER (WHERE NOT (artist_id IS NOT NULL)) AS BIGINT) AS null_keys,
       (SELECT count(*) FROM (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1)) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM artists)) AS BIGINT) AS exact_copies,
       (SELECT count(*) FROM (SELECT artist_id FROM (SELECT DISTINCT * FROM artists) WHERE artist_id IS NOT NULL
                             GROUP BY artist_id HAVING count(*) > 1)) AS conflicting_keys
FROM artists
