-- Every access-file line split into the unquoted layout's fields; '-' reads as NULL.
WITH x AS (
  SELECT file_path,
         coalesce(regexp_full_match(line, '(?s)([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] ([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]+|-) ([^ ]+) (.+)'), false) AS matched,
         regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] ([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]+|-) ([^ ]+) (.+)$',
                        ['client_ip', 'remote_user', 'time', 'method', 'path', 'protocol',
                         'status', 'bytes', 'referrer', 'user_agent']) AS g
  FROM access_files)
SELECT file_path, matched,
       CASE WHEN matched THEN g.client_ip END AS client_ip,
       CASE WHEN matched THEN nullif(g.remote_user, '-') END AS remote_user,
       CASE WHEN matched THEN g."time" END AS "time",
       CASE WHEN matched THEN g.method END AS method,
       CASE WHEN matched THEN g.path END AS path,
       CASE WHEN matched THEN g.protocol END AS protocol,
       CASE WHEN matched THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN matched THEN TRY_CAST(nullif(g.bytes, '-') AS BIGINT) END AS bytes,
       CASE WHEN matched THEN nullif(g.referrer, '-') END AS referrer,
       CASE WHEN matched THEN g.user_agent END AS user_agent
FROM x
