-- Place rows without a server update time get the migration time.
SELECT place_id, CAST(coalesce(CAST(server_last_updated AT TIME ZONE 'UTC' AS TIMESTAMP), TIMESTAMP '2024-05-01 00:00:00') AS TIMESTAMP) AS server_last_updated FROM place
