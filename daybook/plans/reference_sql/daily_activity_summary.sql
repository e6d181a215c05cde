-- Per account and UTC start day: visits and trips of the current items, their durations and visited places.
WITH docs AS (SELECT account, date, CAST(json AS JSON) AS doc FROM raw_files),
occ AS (
  SELECT account, date,
         generate_subscripts(CAST(json_extract(doc, '$.timelineItems') AS JSON[]), 1) - 1 AS pos,
         unnest(CAST(json_extract(doc, '$.timelineItems') AS JSON[])) AS item
  FROM docs
),
typed AS (
  SELECT account, date, CAST(pos AS INTEGER) AS pos,
         lower(json_extract_string(item, '$.itemId')) AS item_id,
         CAST(CAST(json_extract_string(item, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved,
         CAST(TRY_CAST(json_extract_string(item, '$.startDate') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_ts,
         CAST(TRY_CAST(json_extract_string(item, '$.endDate') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS end_ts,
         coalesce(TRY_CAST(json_extract(item, '$.isVisit') AS BOOLEAN), false) AS is_visit,
         CASE WHEN json_type(json_extract(item, '$.place')) = 'OBJECT'
              THEN lower(json_extract_string(item, '$.place.placeId')) END AS place_id
  FROM occ
),
current_items AS (
  SELECT *
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_saved DESC, account DESC, date DESC, pos DESC) AS rn
        FROM typed WHERE item_id IS NOT NULL)
  WHERE rn = 1
)
SELECT account, CAST(start_ts AS DATE) AS day,
       count(*) AS n_items,
       count(*) FILTER (WHERE is_visit) AS n_visits,
       count(*) FILTER (WHERE NOT is_visit) AS n_trips,
       coalesce(sum(CASE WHEN is_visit THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0 END), 0.0) AS visit_seconds,
       coalesce(sum(CASE WHEN NOT is_visit THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0 END), 0.0) AS trip_seconds,
       count(DISTINCT CASE WHEN is_visit THEN place_id END) AS n_places
FROM current_items
GROUP BY account, CAST(start_ts AS DATE)
