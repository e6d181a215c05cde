-- Items whose stored documents hold a newer version than the item table.
WITH docs AS (SELECT CAST(json AS JSON) AS doc FROM raw_files),
occ AS (SELECT unnest(CAST(json_extract(doc, '$.timelineItems') AS JSON[])) AS item FROM docs),
raw AS (
  SELECT lower(json_extract_string(item, '$.itemId')) AS item_id,
         max(CAST(CAST(json_extract_string(item, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS raw_last_saved
  FROM occ GROUP BY 1
),
stored AS (SELECT lower(item_id) AS item_id, max(CAST(coalesce(last_saved, CAST(CAST(json_extract_string(CAST(json AS JSON), '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP)) AS stored_last_saved FROM timeline_item GROUP BY 1)
SELECT r.item_id, raw_last_saved, stored_last_saved FROM raw r LEFT JOIN stored s ON s.item_id = r.item_id
WHERE stored_last_saved IS NULL OR raw_last_saved > stored_last_saved
