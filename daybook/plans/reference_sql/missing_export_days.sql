-- Calendar days missing between an account's first and last exported day.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
),
days AS (
  SELECT DISTINCT account, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM files
  WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
spans AS (SELECT account, min(day) AS lo, max(day) AS hi FROM days GROUP BY account),
cal AS (
  SELECT account, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
),
missing AS (SELECT c.account, c.day FROM cal c WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.account = c.account AND d.day = c.day)),
grouped AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account ORDER BY day) AS INTEGER) AS grp FROM missing)
SELECT account, strftime(day, '%Y-%m-%d') AS date, CAST(count(*) OVER (PARTITION BY account, grp) AS INTEGER) AS gap_days FROM grouped
