"""The reports of ``journeys``, ``servers``, ``regions`` and ``sharing`` stated in DuckDB SQL over the raw tables."""

from hitlens.operators.geo_sql import DECODED
from hitlens.operators.reports_sql import PARSED_REQUESTS

PAGE_TRANSITIONS = PARSED_REQUESTS + """,
steps AS (
  SELECT ip, split_part(endpoint, '?', 1) AS from_page, split_part(lead(endpoint) OVER w, '?', 1) AS to_page, lead(ts) OVER w - ts AS silence
  FROM requests WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, line_no))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT ip) AS clients,
  count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE silence <= INTERVAL 30 MINUTE GROUP BY from_page, to_page
"""

CLIENT_RETENTION = PARSED_REQUESTS + """,
weeks AS (SELECT DISTINCT ip, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM requests WHERE ts IS NOT NULL),
firsts AS (SELECT *, min(week) OVER (PARTITION BY ip) AS first_week FROM weeks)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS clients,
  CAST(sum(count(*) FILTER (week = first_week)) OVER (PARTITION BY first_week) AS BIGINT) AS new_clients
FROM firsts GROUP BY first_week, week
"""

SERVER_LOG_GAPS = PARSED_REQUESTS + """,
steps AS (
  SELECT server, lag(ts) OVER (PARTITION BY server ORDER BY ts) AS last_before, ts AS first_after
  FROM requests LEFT JOIN log_files USING (file_name) WHERE ts IS NOT NULL)
SELECT *, date_diff('second', last_before, first_after) AS seconds FROM steps WHERE first_after - last_before > INTERVAL 30 MINUTE
"""

DAILY_REGION_TRAFFIC = PARSED_REQUESTS + DECODED + """,
placed AS (
  SELECT r.line_no, r.ip, r.ts, r.content_size, d.country_code, d.region_code, row_number() OVER (
    PARTITION BY r.line_no ORDER BY d.fetched_at <= r.ts DESC, CASE WHEN d.fetched_at <= r.ts THEN -epoch_us(d.fetched_at) ELSE epoch_us(d.fetched_at) END,
      d.response_id DESC) AS rn
  FROM requests r LEFT JOIN decoded d ON r.ip = d.ip WHERE r.ts IS NOT NULL)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, country_code, region_code, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
  CAST(sum(CAST(content_size AS HUGEINT)) AS DECIMAL(38, 0)) AS bytes
FROM placed WHERE rn = 1 GROUP BY ALL
"""

ANONYMIZED_LOG_EXPORT = PARSED_REQUESTS + """,
clients AS (SELECT ip, row_number() OVER (ORDER BY min(line_no)) AS number FROM requests GROUP BY ip)
SELECT line_no, 'client-' || number || ' - - [' || ts_raw || '] "' || method || ' ' || regexp_replace(endpoint, '[?].*', '?') || ' ' || protocol
  || '" ' || lpad(CAST(status AS VARCHAR), 3, '0') || ' ' || content_size AS line
FROM requests JOIN clients USING (ip)
"""
