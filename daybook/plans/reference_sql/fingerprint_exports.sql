-- SHA-256 of the compressed bytes of every daily file.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
)
SELECT path, account, date, sha256(content) AS sha256 FROM files
