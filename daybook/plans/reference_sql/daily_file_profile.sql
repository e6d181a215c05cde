-- Per stored document: items, distinct ids, repeats, places, samples and text length.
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
per_doc AS (
  SELECT account, date, count(*) AS n_items, count(DISTINCT item_id) AS n_distinct,
         count(place) AS n_with_place,
         sum(coalesce(json_array_length(json_extract(item, '$.samples')), 0)) AS n_samples
  FROM typed GROUP BY account, date
)
SELECT r.account, r.date, coalesce(n_items, 0) AS n_items, coalesce(n_distinct, 0) AS n_distinct,
       coalesce(n_items, 0) - coalesce(n_distinct, 0) AS n_repeats, coalesce(n_with_place, 0) AS n_with_place,
       CAST(coalesce(n_samples, 0) AS BIGINT) AS n_samples, length(r.json) AS json_chars
FROM raw_files r LEFT JOIN per_doc p ON p.account = r.account AND p.date = r.date
