-- Keys holding at least 5% of their topic's distinct records.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
n AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key)
SELECT k.topic, decode(k.key) AS key_text, k.records, k.records / n.n AS share
FROM k JOIN n ON k.topic = n.topic
WHERE k.records / n.n >= 0.05
