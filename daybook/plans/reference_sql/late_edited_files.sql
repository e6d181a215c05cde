-- Daily files written more than 48 hours after the end of their day.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
),
dated AS (
  SELECT *, try_strptime(date, '%Y-%m-%d') AS day FROM files WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
late AS (
  SELECT path, account, date, modification_time,
         (epoch_us(modification_time) - epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0 AS delay_hours
  FROM dated WHERE day IS NOT NULL
)
SELECT path, account, date, modification_time, delay_hours,
       EXISTS (SELECT 1 FROM raw_files r WHERE r.account = late.account AND r.date = late.date) AS stored
FROM late WHERE delay_hours > 48
