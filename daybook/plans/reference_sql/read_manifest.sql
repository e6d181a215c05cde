-- Stored hashes without documents.
SELECT account, date, sha256 FROM raw_files
