-- Accounts with two or more daily files sharing a date key.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
)
SELECT account, date, count(*) AS n_files, list_sort(list(path)) AS paths FROM files GROUP BY account, date HAVING count(*) > 1
