-- The 20 most requested paths per UTC day of matched unquoted access lines.
WITH m AS (
  SELECT regexp_extract(line, '^[^ ]+ [^ ]+ \[([^\]]*)\] [A-Z]+ ([^ ]+) ', 1) AS t_text,
         regexp_extract(line, '^[^ ]+ [^ ]+ \[([^\]]*)\] [A-Z]+ ([^ ]+) ', 2) AS path
  FROM access_files
  WHERE regexp_full_match(line, '(?s)[^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] [A-Z]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]+|-) [^ ]+ .+')),
d AS (
  SELECT CAST(timezone('UTC', try_strptime(t_text, '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day, path FROM m),
c AS (SELECT day, path, count(*) AS requests FROM d WHERE day IS NOT NULL GROUP BY day, path)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM c
QUALIFY row_number() OVER (PARTITION BY day ORDER BY requests DESC, path) <= 20
