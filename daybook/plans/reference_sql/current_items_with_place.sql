-- Current version of every item, with the name of the newest version of its place.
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
),
items AS (
  SELECT item_id, end_date, last_saved, lower(json_extract_string(place, '$.placeId')) AS place_id
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_saved DESC, account DESC, date DESC, pos DESC) AS rn FROM typed)
  WHERE rn = 1
),
newest_places AS (
  SELECT place_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY last_saved DESC, account DESC, date DESC, pos DESC) AS rn FROM places)
  WHERE rn = 1
)
SELECT i.item_id, i.end_date, i.last_saved, i.place_id, p.name AS place_name
FROM items i LEFT JOIN newest_places p ON p.place_id = i.place_id
