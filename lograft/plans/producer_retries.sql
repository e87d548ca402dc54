-- Later copies of a (topic, key, payload) within 5 s of the group's first record.
WITH r AS (
  SELECT DISTINCT topic, key, value, "partition", "offset", "timestamp" FROM log_records
  WHERE value IS NOT NULL AND octet_length(value) > 0),
f AS (
  SELECT *, first_value(struct_pack(ts := "timestamp", p := "partition", o := "offset"))
            OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS fr
  FROM r)
SELECT topic, "partition", "offset", fr.p AS first_partition, fr.o AS first_offset,
       (epoch_us("timestamp") - epoch_us(fr.ts)) // 1000 AS delay_ms
FROM f
WHERE NOT ("partition" = fr.p AND "offset" = fr.o)
  AND epoch_us("timestamp") - epoch_us(fr.ts) <= 5000000
