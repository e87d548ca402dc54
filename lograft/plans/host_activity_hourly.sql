-- Distinct records and bytes per key text, topic and UTC hour of arrival.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, timezone('UTC', "timestamp") AS ts, octet_length(value) AS size
  FROM log_records)
SELECT decode(key) AS host, topic, date_trunc('hour', ts) AS hour, count(*) AS records,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes
FROM r GROUP BY decode(key), topic, date_trunc('hour', ts)
