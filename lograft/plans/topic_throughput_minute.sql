-- Distinct records and payload bytes per topic and UTC minute of arrival.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, octet_length(value) AS size
  FROM log_records)
SELECT topic, date_trunc('minute', ts) AS minute, count(*) AS records,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size IS NULL OR size = 0) AS null_or_empty
FROM r GROUP BY topic, date_trunc('minute', ts)
