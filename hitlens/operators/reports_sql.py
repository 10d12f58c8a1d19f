"""The log reports stated in DuckDB SQL over the raw tables (views named log_lines, log_files).

They restate what each report returns, independently of the Spark plans, and the test suite
compares both on the shipped tables.
"""

# Parsed requests of readable files: the request grammar, '-' size as 0, signed 64-bit sizes,
# and a timestamp only for a well-shaped date with an English month abbreviation or name.
PARSED_REQUESTS = r"""
WITH src AS (
  SELECT line_no, file_name, value FROM log_lines
  WHERE suffix(file_name, '.log') OR suffix(file_name, '.txt') OR suffix(file_name, '.data')),
shaped AS (
  SELECT line_no, file_name, value,
    regexp_matches(value, '^([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) \[([\w:/]+ [+\-]\d{4})\] "([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+)" (\d{3}) ([^ \t\r\n\v\f]+)') AS ok
  FROM src),
fields AS (
  SELECT line_no, file_name,
    regexp_extract(value, '^([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) \[([\w:/]+ [+\-]\d{4})\] "([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+) ([^ \t\r\n\v\f]+)" (\d{3}) ([^ \t\r\n\v\f]+)',
      ['ip', 'client_id', 'user_id', 'ts_raw', 'method', 'endpoint', 'protocol', 'status_raw', 'size_raw']) AS g
  FROM shaped WHERE ok),
typed AS (
  SELECT line_no, file_name, g.ip AS ip, g.client_id AS client_id, g.user_id AS user_id, g.ts_raw AS ts_raw,
    g.method AS method, g.endpoint AS endpoint, g.protocol AS protocol,
    CAST(g.status_raw AS INTEGER) AS status,
    CASE WHEN g.size_raw = '-' THEN CAST(0 AS BIGINT)
         WHEN regexp_matches(g.size_raw, '^[+\-]?[0-9]+$') THEN TRY_CAST(g.size_raw AS BIGINT) END AS content_size
  FROM fields),
requests AS (
  SELECT line_no, file_name, ip, client_id, user_id, ts_raw,
    CASE WHEN regexp_matches(ts_raw, '^[0-9]{1,2}/[A-Za-z]+/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+\-][0-9]{4}$')
         THEN coalesce(try_strptime(ts_raw, '%d/%b/%Y:%H:%M:%S %z'), try_strptime(ts_raw, '%d/%B/%Y:%H:%M:%S %z')) END AS ts,
    method, endpoint, protocol, status, content_size
  FROM typed WHERE content_size IS NOT NULL)
"""

INGESTED_REQUESTS = PARSED_REQUESTS + "SELECT * FROM requests"

REJECTED_LINES = PARSED_REQUESTS + """
SELECT s.line_no, s.file_name, s.value,
  CASE WHEN s.ok THEN 'bad_size' ELSE 'no_match' END AS reason
FROM shaped s ANTI JOIN requests r ON s.line_no = r.line_no
"""

REQUESTS_PER_IP = PARSED_REQUESTS + "SELECT ip, count(*) AS requests FROM requests GROUP BY ip"

FREQUENT_IPS = PARSED_REQUESTS + "SELECT ip, count(*) AS requests FROM requests GROUP BY ip HAVING count(*) > 30"

STATUS_COUNTS = PARSED_REQUESTS + "SELECT status, count(*) AS requests FROM requests GROUP BY status"

DISTINCT_IP_COUNT = PARSED_REQUESTS + "SELECT count(DISTINCT ip) AS distinct_ips, count(*) AS requests FROM requests"

CLEAN_REQUESTS = PARSED_REQUESTS + "SELECT * FROM requests WHERE status = 200 OR content_size <> 0"

CLEANED_COUNT = PARSED_REQUESTS + "SELECT count(*) AS cleaned FROM requests WHERE status = 200 OR content_size <> 0"

TRAFFIC_SUMMARY = PARSED_REQUESTS + """
SELECT min(content_size) AS minimum,
  CAST(sum(CAST(content_size AS HUGEINT)) // count(*) AS BIGINT) AS average,
  max(content_size) AS maximum
FROM requests
"""

POSITIVE_TRAFFIC_STATS = PARSED_REQUESTS + """
, s AS (SELECT min(content_size) AS mn, CAST(sum(CAST(content_size AS HUGEINT)) // count(*) AS BIGINT) AS av,
          max(content_size) AS mx FROM requests WHERE content_size > 0)
SELECT 'minimum' AS label, mn AS value FROM s
UNION ALL SELECT 'average', av FROM s
UNION ALL SELECT 'maximum', mx FROM s
"""

TRAFFIC_TEXT = PARSED_REQUESTS + """
SELECT 'Minimum: ' || min(content_size) || '; Average: ' || CAST(sum(CAST(content_size AS HUGEINT)) // count(*) AS BIGINT)
  || '; Maximum: ' || max(content_size) AS text
FROM requests HAVING count(*) > 0
"""

CLOCK_KEYS = PARSED_REQUESTS + """
SELECT line_no, CAST((hour(ts AT TIME ZONE 'UTC') % 12) * 60 + minute(ts AT TIME ZONE 'UTC') AS INTEGER) AS clock_key
FROM requests
"""

FORMAT_LOG_LINES = PARSED_REQUESTS + """
SELECT line_no, ip || ' ' || client_id || ' ' || user_id || ' [' || ts_raw || '] "' || method || ' ' || endpoint
  || ' ' || protocol || '" ' || lpad(CAST(status AS VARCHAR), 3, '0') || ' ' || content_size AS line
FROM requests
"""

LOG_OVERVIEW_REPORT = PARSED_REQUESTS + """
, per_ip AS (SELECT ip, count(*) AS n FROM requests GROUP BY ip),
d AS (SELECT 'distinct_ips' AS section, ip AS label, CAST(NULL AS BIGINT) AS value FROM per_ip ORDER BY ip LIMIT 100),
f AS (SELECT 'frequent_ips' AS section, ip AS label, n AS value FROM per_ip WHERE n > 30 ORDER BY n DESC, ip LIMIT 100),
s AS (SELECT 'status' AS section, lpad(CAST(status AS VARCHAR), 3, '0') AS label, count(*) AS value
      FROM requests GROUP BY status ORDER BY status LIMIT 100),
t AS (SELECT min(content_size) AS mn, CAST(sum(CAST(content_size AS HUGEINT)) // count(*) AS BIGINT) AS av,
        max(content_size) AS mx FROM requests)
SELECT * FROM d UNION ALL SELECT * FROM f UNION ALL SELECT * FROM s
UNION ALL SELECT 'traffic', 'minimum', mn FROM t
UNION ALL SELECT 'traffic', 'average', av FROM t
UNION ALL SELECT 'traffic', 'maximum', mx FROM t
"""

FREQUENT_IP_STATUS_COUNTS = PARSED_REQUESTS + """
, f AS (SELECT ip FROM requests GROUP BY ip HAVING count(*) > 30)
SELECT r.ip, r.status, count(*) AS requests FROM requests r SEMI JOIN f ON r.ip = f.ip GROUP BY r.ip, r.status
"""

SERVER_TRAFFIC_STATS = PARSED_REQUESTS + """
SELECT f.server, count(*) AS requests, min(r.content_size) AS minimum,
  CAST(sum(CAST(r.content_size AS HUGEINT)) // count(*) AS BIGINT) AS average, max(r.content_size) AS maximum
FROM requests r LEFT JOIN log_files f ON r.file_name = f.file_name
GROUP BY f.server
"""

INGEST_QUALITY_BY_FILE = PARSED_REQUESTS + """
, parsed_rows AS (SELECT file_name, count(*) AS parsed, count(*) FILTER (WHERE ts IS NULL) AS null_ts
                  FROM requests GROUP BY file_name),
rejected_rows AS (
  SELECT s.file_name,
    count(*) FILTER (WHERE s.ok) AS bad_size, count(*) FILTER (WHERE NOT s.ok) AS no_match
  FROM shaped s ANTI JOIN requests r ON s.line_no = r.line_no GROUP BY s.file_name),
all_files AS (SELECT file_name, count(*) AS lines FROM log_lines GROUP BY file_name)
SELECT a.file_name,
  (suffix(a.file_name, '.log') OR suffix(a.file_name, '.txt') OR suffix(a.file_name, '.data')) AS is_read,
  a.lines, coalesce(p.parsed, 0) AS parsed, coalesce(j.no_match, 0) AS no_match,
  coalesce(j.bad_size, 0) AS bad_size, coalesce(p.null_ts, 0) AS null_ts
FROM all_files a LEFT JOIN parsed_rows p USING (file_name) LEFT JOIN rejected_rows j USING (file_name)
"""

ENDPOINT_TRAFFIC = PARSED_REQUESTS + """
, paths AS (
  SELECT split_part(endpoint, '?', 1) AS path, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
         CAST(sum(content_size) AS DECIMAL(38, 0)) AS bytes
  FROM requests GROUP BY 1)
SELECT *, rank() OVER (ORDER BY requests DESC) AS place FROM paths
"""

HOURLY_STATUS_CLASSES = PARSED_REQUESTS + """
SELECT date_trunc('hour', r.ts) AS hour, f.server, (r.status // 100) || 'xx' AS status_class, count(*) AS requests
FROM requests r LEFT JOIN log_files f USING (file_name) GROUP BY ALL
"""

LATE_LINES_BY_FILE = PARSED_REQUESTS + """
, steps AS (
  SELECT file_name, epoch(lag(ts) OVER (PARTITION BY file_name ORDER BY line_no)) - epoch(ts) AS back
  FROM requests WHERE ts IS NOT NULL)
SELECT file_name, count(*) AS timed_lines, count(*) FILTER (back > 0) AS late_lines,
       CAST(max(back) FILTER (back > 0) AS BIGINT) AS max_step_back
FROM steps GROUP BY file_name
"""
