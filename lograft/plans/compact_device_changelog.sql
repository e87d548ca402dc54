-- Latest record of each non-NULL key, whatever its value.
WITH r AS (SELECT DISTINCT * FROM device_changes WHERE key IS NOT NULL)
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM r
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
