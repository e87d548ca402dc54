-- Live devices with no record in the 24 hours before the newest record.
WITH r AS (SELECT DISTINCT * FROM device_changes WHERE key IS NOT NULL),
c AS (
  SELECT decode(key) AS ipsource, try(decode(value)) AS v, value IS NULL AS is_delete, "offset", "partition"
  FROM r),
a AS (
  SELECT * FROM c
  WHERE is_delete
     OR (v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.familly') = 'VARCHAR')),
t AS (
  SELECT ipsource, json_extract_string(v, '$.familly') AS familly FROM a
  QUALIFY row_number() OVER (PARTITION BY ipsource ORDER BY "offset" DESC, "partition" DESC) = 1 AND NOT is_delete),
p AS (SELECT decode(key) AS host, max("timestamp") AS last_seen FROM log_records GROUP BY decode(key)),
mx AS (SELECT max("timestamp") AS newest FROM log_records)
SELECT t.ipsource, t.familly, timezone('UTC', p.last_seen) AS last_seen
FROM t LEFT JOIN p ON t.ipsource = p.host CROSS JOIN mx
WHERE p.last_seen IS NULL OR p.last_seen < mx.newest - INTERVAL 24 HOUR
