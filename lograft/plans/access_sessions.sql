-- Each client's requests cut into sessions at gaps of more than 30 minutes.
WITH m AS (
  SELECT regexp_extract(line, '^([^ ]+) [^ ]+ \[([^\]]*)\] [A-Z]+ [^ ]+ [^ ]+ ([0-9]{3}) ([0-9]+|-) ', 1) AS client_ip,
         try_strptime(regexp_extract(line, '^([^ ]+) [^ ]+ \[([^\]]*)\] [A-Z]+ [^ ]+ [^ ]+ ([0-9]{3}) ([0-9]+|-) ', 2), '%d/%b/%Y:%H:%M:%S %z') AS t,
         CAST(regexp_extract(line, '^([^ ]+) [^ ]+ \[([^\]]*)\] [A-Z]+ [^ ]+ [^ ]+ ([0-9]{3}) ([0-9]+|-) ', 3) AS INTEGER) AS status,
         TRY_CAST(regexp_extract(line, '^([^ ]+) [^ ]+ \[([^\]]*)\] [A-Z]+ [^ ]+ [^ ]+ ([0-9]{3}) ([0-9]+|-) ', 4) AS BIGINT) AS bytes
  FROM access_files
  WHERE regexp_full_match(line, '(?s)[^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] [A-Z]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]+|-) [^ ]+ .+')),
v AS (SELECT * FROM m WHERE t IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY client_ip ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY client_ip ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM v),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY client_ip ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_ip, timezone('UTC', min(t)) AS session_start, timezone('UTC', max(t)) AS session_end, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(*) FILTER (WHERE status >= 400) AS errors
FROM s GROUP BY client_ip, sid
