-- Rows, distinct records and payload faults per topic.
WITH t AS (SELECT topic, count(*) AS n_rows FROM log_records GROUP BY topic),
r AS (
  SELECT DISTINCT topic, "partition", "offset", key IS NULL AS null_key, value IS NULL AS null_value,
         octet_length(value) AS size, value IS NOT NULL AND try(decode(value)) IS NULL AS bad_utf8
  FROM log_records)
SELECT r.topic, t.n_rows AS "rows", count(*) AS records, t.n_rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE null_value) AS null_values,
       count(*) FILTER (WHERE size = 0) AS empty_values,
       count(*) FILTER (WHERE bad_utf8) AS invalid_utf8,
       count(*) FILTER (WHERE null_key) AS null_keys,
       max(size) AS max_value_bytes
FROM r JOIN t ON r.topic = t.topic
GROUP BY r.topic, t.n_rows
