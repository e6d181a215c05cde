-- Daily files that are new or whose bytes changed since stored.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
)
SELECT f.path, f.account, f.date, sha256(f.content) AS sha256, r.sha256 IS NULL AS is_new
FROM files f LEFT JOIN raw_files r ON r.account = f.account AND r.date = f.date
WHERE r.sha256 IS NULL OR r.sha256 <> sha256(f.content)
