-- Each distinct version of each item with its first and last date and latest place.
WITH docs AS (SELECT account, date, CAST(json AS JSON) AS doc FROM raw_files),
occ AS (
  SELECT account, date,
         generate_subscripts(CAST(json_extract(doc, '$.timelineItems') AS JSON[]), 1) - 1 AS pos,
         unnest(CAST(json_extract(doc, '$.timelineItems') AS JSON[])) AS item
  FROM docs
),
typed AS (
  SELECT account, date, CAST(pos AS INTEGER) AS pos, item,
         lower(json_extract_string(item, '$.itemId')) AS item_id,
         CAST(CAST(json_extract_string(item, '$.endDate') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS end_date,
         CAST(CAST(json_extract_string(item, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved,
         json_extract_string(item, '$.startDate') AS start_date,
         CASE WHEN json_type(json_extract(item, '$.place')) = 'OBJECT' THEN json_extract(item, '$.place') END AS place
  FROM occ
),
places AS (
  SELECT account, date, pos, item_id,
         lower(json_extract_string(place, '$.placeId')) AS place_id,
         CAST(CAST(json_extract_string(place, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved,
         json_extract_string(place, '$.name') AS name
  FROM typed WHERE place IS NOT NULL
)
SELECT item_id, last_saved, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
       arg_max(lower(json_extract_string(place, '$.placeId')), account || chr(1) || date || chr(1) || lpad(CAST(pos AS VARCHAR), 10, '0')) AS place_id
FROM typed GROUP BY item_id, last_saved
