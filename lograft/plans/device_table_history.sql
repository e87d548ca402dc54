-- Accepted non-delete changes with the arrival of the key's next accepted change as their end.
WITH r AS (SELECT DISTINCT * FROM device_changes WHERE key IS NOT NULL),
c AS (
  SELECT decode(key) AS ipsource, try(decode(value)) AS v, value IS NULL AS is_delete,
         "offset", "partition", timezone('UTC', "timestamp") AS ts
  FROM r),
a AS (
  SELECT * FROM c
  WHERE is_delete
     OR (v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.familly') = 'VARCHAR')),
h AS (SELECT *, lead(ts) OVER (PARTITION BY ipsource ORDER BY "offset", "partition") AS valid_to FROM a)
SELECT ipsource, "offset" AS src_offset, json_extract_string(v, '$.familly') AS familly, ts AS valid_from, valid_to
FROM h WHERE NOT is_delete
