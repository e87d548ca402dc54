-- Positions that occur in more than one row.
SELECT topic, "partition", "offset", count(*) AS copies
FROM log_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
