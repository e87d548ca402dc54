-- Each access-file line as UTF-8 bytes with its file and no position.
SELECT file_path, encode(line) AS value, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset"
FROM access_files
