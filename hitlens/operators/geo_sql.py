"""The geo reports stated in DuckDB SQL over the raw tables (views log_lines, geo_responses)."""

from hitlens.operators.reports_sql import PARSED_REQUESTS

# Decoded answers: status 200 and a body that is a JSON object; each field only when its JSON
# type is the expected one (string, number, integral number).
DECODED = r"""
, decoded AS (
  SELECT response_id, ip, fetched_at,
    CASE WHEN json_type(body, '$.ip') = 'VARCHAR' THEN body ->> '$.ip' END AS body_ip,
    CASE WHEN json_type(body, '$.country_code') = 'VARCHAR' THEN body ->> '$.country_code' END AS country_code,
    CASE WHEN json_type(body, '$.country_name') = 'VARCHAR' THEN body ->> '$.country_name' END AS country_name,
    CASE WHEN json_type(body, '$.region_code') = 'VARCHAR' THEN body ->> '$.region_code' END AS region_code,
    CASE WHEN json_type(body, '$.region_name') = 'VARCHAR' THEN body ->> '$.region_name' END AS region_name,
    CASE WHEN json_type(body, '$.city') = 'VARCHAR' THEN body ->> '$.city' END AS city,
    CASE WHEN json_type(body, '$.zip_code') = 'VARCHAR' THEN body ->> '$.zip_code' END AS zip_code,
    CASE WHEN json_type(body, '$.time_zone') = 'VARCHAR' THEN body ->> '$.time_zone' END AS time_zone,
    CASE WHEN json_type(body, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(body, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(body, '$.metro_code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.metro_code' AS INTEGER) END AS metro_code
  FROM geo_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
cache AS (
  SELECT * EXCLUDE (body_ip, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, response_id DESC) AS rn FROM decoded)
  WHERE rn = 1)
"""

_GEO_ONLY = "WITH dummy AS (SELECT 1)" + DECODED

DECODE_GEO_RESPONSES = _GEO_ONLY + "SELECT * FROM decoded"

UPSERT_GEO_CACHE = _GEO_ONLY + """
SELECT ip, response_id, fetched_at, country_code, country_name, region_code, region_name, city, zip_code,
  time_zone, latitude, longitude, metro_code FROM cache
"""

_GEO_FIELDS = ("c.country_code, c.country_name, c.region_code, c.region_name, c.city, c.zip_code, c.time_zone, "
               "c.latitude, c.longitude, c.metro_code")

IP_GEO_ENRICH = PARSED_REQUESTS + DECODED + f"""
, per_ip AS (SELECT ip, count(*) AS requests FROM requests GROUP BY ip)
SELECT p.ip, p.requests, {_GEO_FIELDS} FROM per_ip p LEFT JOIN cache c ON p.ip = c.ip
"""

FREQUENT_IP_GEO_REPORT = PARSED_REQUESTS + DECODED + f"""
, top AS (SELECT ip, count(*) AS requests FROM requests GROUP BY ip HAVING count(*) > 30
          ORDER BY requests DESC, ip LIMIT 100)
SELECT t.ip, t.requests, {_GEO_FIELDS} FROM top t LEFT JOIN cache c ON t.ip = c.ip ORDER BY t.ip
"""

COUNTRY_REQUEST_COUNTS = PARSED_REQUESTS + DECODED + """
, per_ip AS (SELECT ip, count(*) AS requests FROM requests GROUP BY ip)
SELECT c.country_code, CAST(sum(p.requests) AS BIGINT) AS requests, count(*) AS distinct_ips
FROM per_ip p LEFT JOIN cache c ON p.ip = c.ip GROUP BY c.country_code
"""

PENDING_GEO_LOOKUPS = PARSED_REQUESTS + DECODED + """
, f AS (SELECT ip, count(*) AS requests FROM requests GROUP BY ip HAVING count(*) > 30),
a AS (SELECT ip, count(*) AS attempts, max(fetched_at) AS last_attempt FROM geo_responses GROUP BY ip)
SELECT f.ip, f.requests, coalesce(a.attempts, 0) AS attempts, a.last_attempt
FROM f ANTI JOIN cache c ON f.ip = c.ip LEFT JOIN a ON f.ip = a.ip
"""
