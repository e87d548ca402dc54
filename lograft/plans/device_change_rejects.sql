-- Changelog records the device table skips, with the reason.
WITH r AS (SELECT DISTINCT * FROM device_changes),
c AS (
  SELECT "partition", "offset", key, value, try(decode(value)) AS v FROM r)
SELECT "partition", "offset",
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'bad_json'
            ELSE 'bad_familly' END AS reason,
       v AS raw
FROM c
WHERE key IS NULL
   OR (value IS NOT NULL
       AND NOT coalesce(v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
                        AND json_type(v, '$.familly') = 'VARCHAR', false))
