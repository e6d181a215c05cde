-- Status of every stored date and daily file since the previous run.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
),
per_key AS (
  SELECT account, date, count(*) AS n, max(modification_time) AS modification_time, any_value(sha256(content)) AS sha
  FROM files GROUP BY account, date
)
SELECT coalesce(p.account, r.account) AS account, coalesce(p.date, r.date) AS date,
       CASE WHEN p.n IS NULL THEN 'vanished' WHEN p.n > 1 THEN 'collision' WHEN r.sha256 IS NULL THEN 'new'
            WHEN p.sha = r.sha256 THEN 'unchanged' ELSE 'changed' END AS status,
       p.modification_time
FROM per_key p FULL OUTER JOIN raw_files r ON r.account = p.account AND r.date = p.date
