-- Distinct records per partition, summarised per topic.
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
p AS (SELECT topic, "partition", count(*) AS n FROM r GROUP BY topic, "partition")
SELECT topic, count(*) AS partitions, min(n) AS min_records, max(n) AS max_records,
       avg(n) AS mean_records, max(n) / avg(n) AS imbalance
FROM p GROUP BY topic
