-- First, last and number of distinct offsets per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records
FROM log_records
GROUP BY topic, "partition"
