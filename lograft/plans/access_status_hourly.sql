-- Requests and bytes per UTC hour of the request time and status, matched unquoted lines only.
WITH m AS (
  SELECT line FROM access_files
  WHERE regexp_full_match(line, '(?s)[^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] [A-Z]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]+|-) [^ ]+ .+')),
p AS (
  SELECT timezone('UTC', try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS t,
         CAST(regexp_extract(line, '\] [A-Z]+ [^ ]+ [^ ]+ ([0-9]{3}) ', 1) AS INTEGER) AS status,
         TRY_CAST(regexp_extract(line, '\] [A-Z]+ [^ ]+ [^ ]+ [0-9]{3} ([0-9]+) ', 1) AS BIGINT) AS bytes
  FROM m)
SELECT date_trunc('hour', t) AS hour, status, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM p GROUP BY date_trunc('hour', t), status
