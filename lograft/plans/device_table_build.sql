-- Latest accepted change per key; a NULL value deletes; familly must be a JSON string.
WITH r AS (SELECT DISTINCT * FROM device_changes WHERE key IS NOT NULL),
c AS (
  SELECT decode(key) AS ipsource, try(decode(value)) AS v, value IS NULL AS is_delete,
         "offset", "partition", timezone('UTC', "timestamp") AS ts
  FROM r),
a AS (
  SELECT * FROM c
  WHERE is_delete
     OR (v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.familly') = 'VARCHAR')),
w AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY ipsource ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT ipsource, json_extract_string(v, '$.familly') AS familly, ts AS updated_at, "offset" AS src_offset
FROM w WHERE NOT is_delete
