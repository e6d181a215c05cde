-- Per current item (newest occurrence per item id): its location fixes, moving fixes, time span and mean accuracy.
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
         CAST(CAST(json_extract_string(item, '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_saved
  FROM occ
),
current_items AS (
  SELECT item_id, last_saved, item
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_saved DESC, account DESC, date DESC, pos DESC) AS rn
        FROM typed WHERE item_id IS NOT NULL)
  WHERE rn = 1
),
fixes AS (
  SELECT item_id, unnest(CAST(json_extract(item, '$.samples') AS JSON[])) AS fix FROM current_items
),
fix_figures AS (
  SELECT item_id,
         count(*) AS n_samples,
         count(*) FILTER (WHERE json_extract_string(fix, '$.movingState') = 'moving') AS n_moving,
         min(CAST(TRY_CAST(json_extract_string(fix, '$.date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS first_sample,
         max(CAST(TRY_CAST(json_extract_string(fix, '$.date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_sample,
         avg(TRY_CAST(json_extract(fix, '$.location.horizontalAccuracy') AS DOUBLE)) AS mean_accuracy
  FROM fixes GROUP BY item_id
)
SELECT c.item_id, c.last_saved,
       coalesce(f.n_samples, 0) AS n_samples,
       coalesce(f.n_moving, 0) AS n_moving,
       f.first_sample, f.last_sample,
       (epoch_us(f.last_sample) - epoch_us(f.first_sample)) / 1000000.0 AS span_seconds,
       f.mean_accuracy
FROM current_items c LEFT JOIN fix_figures f ON f.item_id = c.item_id
