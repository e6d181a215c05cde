-- Stored places no item refers to, one row per lower-case id.
WITH rows AS (
  SELECT lower(place_id) AS place_id, CAST(coalesce(last_saved, CAST(CAST(json_extract_string(CAST(json AS JSON), '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP) AS last_saved,
         json_extract_string(CAST(json AS JSON), '$.name') AS name, server_last_updated
  FROM place
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY last_saved DESC, server_last_updated DESC, name DESC) AS rn FROM rows)
SELECT place_id, last_saved, name FROM ranked
WHERE rn = 1 AND place_id NOT IN (SELECT lower(place_id) FROM timeline_item WHERE place_id IS NOT NULL)
