-- Duplicate keys and NULL required columns of the three stored tables.
WITH ti AS (SELECT count(*) AS c FROM timeline_item GROUP BY lower(item_id)),
     pl AS (SELECT count(*) AS c FROM place GROUP BY lower(place_id)),
     rf AS (SELECT count(*) AS c FROM raw_files GROUP BY account, date)
SELECT 'timeline_item' AS tbl, 'duplicate_key' AS rule, 'item_id' AS col, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS n FROM ti
UNION ALL SELECT 'place', 'duplicate_key', 'place_id', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) FROM pl
UNION ALL SELECT 'raw_files', 'duplicate_key', 'account,date', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) FROM rf
UNION ALL SELECT 'timeline_item', 'null', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM timeline_item
UNION ALL SELECT 'timeline_item', 'null', 'json', count(*) FILTER (WHERE json IS NULL) FROM timeline_item
UNION ALL SELECT 'timeline_item', 'null', 'end_date', count(*) FILTER (WHERE end_date IS NULL) FROM timeline_item
UNION ALL SELECT 'timeline_item', 'null', 'last_saved', count(*) FILTER (WHERE last_saved IS NULL) FROM timeline_item
UNION ALL SELECT 'timeline_item', 'null', 'server_last_updated', count(*) FILTER (WHERE server_last_updated IS NULL) FROM timeline_item
UNION ALL SELECT 'place', 'null', 'place_id', count(*) FILTER (WHERE place_id IS NULL) FROM place
UNION ALL SELECT 'place', 'null', 'json', count(*) FILTER (WHERE json IS NULL) FROM place
UNION ALL SELECT 'place', 'null', 'last_saved', count(*) FILTER (WHERE last_saved IS NULL) FROM place
UNION ALL SELECT 'place', 'null', 'server_last_updated', count(*) FILTER (WHERE server_last_updated IS NULL) FROM place
UNION ALL SELECT 'raw_files', 'null', 'account', count(*) FILTER (WHERE account IS NULL) FROM raw_files
UNION ALL SELECT 'raw_files', 'null', 'date', count(*) FILTER (WHERE date IS NULL) FROM raw_files
UNION ALL SELECT 'raw_files', 'null', 'sha256', count(*) FILTER (WHERE sha256 IS NULL) FROM raw_files
UNION ALL SELECT 'raw_files', 'null', 'json', count(*) FILTER (WHERE json IS NULL) FROM raw_files
