-- Per account: stored dates and the current items its documents hold.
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
  SELECT item_id, end_date, lower(json_extract_string(place, '$.placeId')) AS place_id
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_saved DESC, account DESC, date DESC, pos DESC) AS rn FROM typed)
  WHERE rn = 1
),
held AS (SELECT DISTINCT account, item_id FROM typed),
per_account AS (
  SELECT h.account, count(*) AS n_items, count(i.place_id) AS n_with_place, count(DISTINCT i.place_id) AS n_places,
         min(i.end_date) AS first_end, max(i.end_date) AS last_end
  FROM held h JOIN items i ON i.item_id = h.item_id GROUP BY h.account
),
dates AS (SELECT account, count(*) AS n_dates FROM raw_files GROUP BY account)
SELECT d.account, d.n_dates, coalesce(n_items, 0) AS n_items, coalesce(n_with_place, 0) AS n_with_place,
       coalesce(n_places, 0) AS n_places, first_end, last_end
FROM dates d LEFT JOIN per_account p ON p.account = d.account
