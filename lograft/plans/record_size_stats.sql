-- Payload sizes per topic; percentiles by nearest rank.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS size
  FROM log_records WHERE value IS NOT NULL),
o AS (
  SELECT topic, size, row_number() OVER (PARTITION BY topic ORDER BY size) AS rn,
         count(*) OVER (PARTITION BY topic) AS n
  FROM r)
SELECT topic, count(*) AS records, min(size) AS min_bytes, max(size) AS max_bytes, avg(size) AS mean_bytes,
       min(size) FILTER (WHERE rn >= ceil(n * 50 / 100.0)) AS p50_bytes,
       min(size) FILTER (WHERE rn >= ceil(n * 99 / 100.0)) AS p99_bytes
FROM o GROUP BY topic
