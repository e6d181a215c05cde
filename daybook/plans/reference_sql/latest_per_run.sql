-- Runs of adjacent equal item ids within an account, each kept at its newest member.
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
seq AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY date, pos) - 1 AS seq FROM typed),
runs AS (SELECT *, seq - row_number() OVER (PARTITION BY account, item_id ORDER BY seq) AS grp FROM seq),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account, item_id, grp ORDER BY last_saved DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY account, item_id, grp) AS run_length
  FROM runs
)
SELECT account, seq, item_id, date, pos, last_saved, run_length FROM ranked WHERE rn = 1
