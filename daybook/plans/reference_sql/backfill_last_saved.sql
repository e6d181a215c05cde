-- Item versions with old-format rows filled from the payload.
SELECT item_id, CAST(coalesce(last_saved, CAST(CAST(json_extract_string(CAST(json AS JSON), '$.lastSaved') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP) AS last_saved FROM timeline_item
