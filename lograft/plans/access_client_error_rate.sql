-- Requests, failures and distinct paths per client of matched unquoted access lines.
WITH p AS (
  SELECT regexp_extract(line, '^(\S+) \S+ \[[^\]]*\] [A-Z]+ (\S+) \S+ ([0-9]{3}) ', 1) AS client_ip,
         regexp_extract(line, '^(\S+) \S+ \[[^\]]*\] [A-Z]+ (\S+) \S+ ([0-9]{3}) ', 2) AS path,
         CAST(regexp_extract(line, '^(\S+) \S+ \[[^\]]*\] [A-Z]+ (\S+) \S+ ([0-9]{3}) ', 3) AS INTEGER) AS status
  FROM access_files
  WHERE regexp_full_match(line, '(?s)[^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] [A-Z]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]+|-) [^ ]+ .+'))
SELECT client_ip, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate, count(DISTINCT path) AS paths
FROM p GROUP BY client_ip
