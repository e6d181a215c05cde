-- Every distinct name of each place over its embedded copies, with copy counts and version and date ranges.
WITH docs AS (SELECT account, date, CAST(json AS JSON) AS doc FROM raw_files),
occ AS (
  SELECT account, date,
         unnest(CAST(json_extract(doc, '$.timelineItems') AS JSON[])) AS item
  FROM docs
),
copies AS (
  SELECT date, place,
         lower(json_extract_string(place, '$.placeId')) AS place_id,
         CAST(CAST(json_extract_string(place, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved,
         json_extract_string(place, '$.name') AS name
  FROM (SELECT date, CASE WHEN json_type(json_extract(item, '$.place')) = 'OBJECT' THEN json_extract(item, '$.place') END AS place FROM occ)
  WHERE place IS NOT NULL
)
SELECT place_id, name,
       count(*) AS n_copies,
       min(last_saved) AS first_last_saved,
       max(last_saved) AS last_last_saved,
       min(date) AS first_date,
       max(date) AS last_date,
       count(*) OVER (PARTITION BY place_id) AS n_names
FROM copies
WHERE place_id IS NOT NULL
GROUP BY place_id, name
