"""Similarity views stated in DuckDB SQL over the raw tables (view log_lines)."""

from hitlens.operators.reports_sql import PARSED_REQUESTS

# Cleaned requests with the clock key: minute of a twelve-hour UTC clock, null for a null time.
CLEANED = PARSED_REQUESTS + """
, cleaned AS (
  SELECT line_no, ip, content_size, endpoint,
    CAST((hour(ts AT TIME ZONE 'UTC') % 12) * 60 + minute(ts AT TIME ZONE 'UTC') AS INTEGER) AS clock_key
  FROM requests WHERE status = 200 OR content_size <> 0)
"""

# score(l, r) summed in key order: address 0.75, size 0.3, path 0.8, clock minute 0.15.
_SCORE = """((((CAST(0 AS DOUBLE)
    + CASE WHEN l.ip = r.ip THEN CAST(0.75 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
    + CASE WHEN l.content_size = r.content_size THEN CAST(0.3 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
    + CASE WHEN l.endpoint = r.endpoint THEN CAST(0.8 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
    + CASE WHEN l.clock_key = r.clock_key THEN CAST(0.15 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)"""

REPEATED_REQUEST_GROUPS = CLEANED + """
SELECT ip, content_size, endpoint, clock_key, count(*) AS requests, min(line_no) AS first_line_no
FROM cleaned WHERE clock_key IS NOT NULL
GROUP BY ip, content_size, endpoint, clock_key HAVING count(*) >= 2
"""

SIMILARITY_PAIRS = CLEANED + f"""
SELECT l.line_no AS left_id, r.line_no AS right_id, {_SCORE} AS score
FROM cleaned l JOIN cleaned r ON l.line_no < r.line_no
  AND (l.ip = r.ip OR l.content_size = r.content_size OR l.endpoint = r.endpoint OR l.clock_key = r.clock_key)
"""

STRONG_SIMILARITY_PAIRS = CLEANED + f"""
SELECT l.line_no AS left_id, r.line_no AS right_id, {_SCORE} AS score
FROM cleaned l JOIN cleaned r ON l.line_no < r.line_no AND l.ip = r.ip AND l.endpoint = r.endpoint
"""

# Groups of requests that agree on two of the keys with a weight of one or more together.
SIMILAR_REQUEST_GROUPS = CLEANED + """
SELECT CASE GROUPING(ip, content_size, endpoint) WHEN 1 THEN 'ip+content_size' WHEN 2 THEN 'ip+endpoint' ELSE 'content_size+endpoint' END AS shared,
  ip, content_size, endpoint, CAST(NULL AS INTEGER) AS clock_key,
  CASE GROUPING(ip, content_size, endpoint) WHEN 1 THEN 1.05 WHEN 2 THEN 1.55 ELSE 1.1 END::DOUBLE AS score,
  count(*) AS requests, CAST(count(*) * (count(*) - 1) // 2 AS DECIMAL(38, 0)) AS pairs, min(line_no) AS first_line_no
FROM cleaned GROUP BY GROUPING SETS ((ip, content_size), (ip, endpoint), (content_size, endpoint)) HAVING count(*) > 1
"""
