-- Records of events and fwlogs from each partition's first offset at or after 2025-02-10 UTC.
WITH r AS (SELECT DISTINCT * FROM log_records WHERE topic IN ('events', 'fwlogs')),
s AS (
  SELECT topic, "partition", min("offset") AS start_offset FROM r
  WHERE "timestamp" >= TIMESTAMPTZ '2025-02-10 00:00:00+00'
  GROUP BY topic, "partition")
SELECT r.key, r.value, r.topic, r."partition", r."offset", timezone('UTC', r."timestamp") AS "timestamp"
FROM r JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
