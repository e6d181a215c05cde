-- Places whose newest embedded copy is newer than the stored row, or have no row.
WITH docs AS (SELECT account, date, CAST(json AS JSON) AS doc FROM raw_files),
occ AS (SELECT unnest(CAST(json_extract(doc, '$.timelineItems') AS JSON[])) AS item FROM docs),
copies AS (
  SELECT lower(json_extract_string(json_extract(item, '$.place'), '$.placeId')) AS place_id,
         CAST(CAST(json_extract_string(json_extract(item, '$.place'), '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved
  FROM occ WHERE json_type(json_extract(item, '$.place')) = 'OBJECT'
),
raw AS (SELECT place_id, max(last_saved) AS raw_last_saved FROM copies GROUP BY place_id),
stored AS (SELECT lower(place_id) AS place_id, max(CAST(coalesce(last_saved, CAST(CAST(json_extract_string(CAST(json AS JSON), '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP)) AS stored_last_saved FROM place GROUP BY lower(place_id))
SELECT r.place_id, raw_last_saved, stored_last_saved FROM raw r LEFT JOIN stored s ON s.place_id = r.place_id
WHERE stored_last_saved IS NULL OR raw_last_saved > stored_last_saved
