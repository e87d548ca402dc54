-- One row per distinct position; copies are identical rows.
SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM log_records
