"""The reports on clients over time stated in DuckDB SQL over the raw tables."""

from hitlens.operators.reports_sql import PARSED_REQUESTS

CLIENT_VISITS = PARSED_REQUESTS + """,
steps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM requests WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, line_no)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY ts, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM steps)
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
  CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38, 0)) AS bytes,
  first(endpoint ORDER BY ts, line_no) AS entry_endpoint, last(endpoint ORDER BY ts, line_no) AS exit_endpoint
FROM numbered GROUP BY ip, visit
"""

CLIENT_PEAK_RATES = PARSED_REQUESTS + """,
rates AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts
    RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999 seconds' FOLLOWING) AS inside
  FROM requests WHERE ts IS NOT NULL)
SELECT ip, max(inside) AS peak_requests, first(ts ORDER BY inside DESC, ts) AS peak_at FROM rates GROUP BY ip
"""

DAILY_TRAFFIC = PARSED_REQUESTS + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, server, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
  count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
  CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38, 0)) AS bytes
FROM requests LEFT JOIN log_files USING (file_name) GROUP BY ALL
"""
