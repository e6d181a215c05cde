-- Stored documents with no daily file any more.
WITH files AS (
  SELECT path, CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS modification_time, length, content,
         regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 1) AS account,
         split_part(regexp_extract(path, '^/exports/([^/]+)/Export/JSON/Daily/([^/]+)$', 2), '.', 1) AS date
  FROM export_files
  WHERE regexp_matches(path, '^/exports/[^/]+/Export/JSON/Daily/[^/]+$') AND path LIKE '%.gz' AND length > 0
)
SELECT account, date, sha256, CAST(coalesce(json_array_length(json_extract(CAST(json AS JSON), '$.timelineItems')), 0) AS BIGINT) AS n_items
FROM raw_files r
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.account = r.account AND f.date = r.date)
