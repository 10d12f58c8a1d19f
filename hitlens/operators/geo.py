"""Geolocation records: decoding raw service answers, the current record per address, enrichment.

Answers are decoded with Spark's VARIANT functions, which keep each JSON value's own type, so a
field holding a value of the wrong JSON type reads as null instead of being coerced. The current
record per address is a ``max_by`` aggregate ordered by (fetched_at, response_id): it is partially
aggregated before the shuffle, and because max is associative and commutative, merging answers in
any order or batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.operators import reports

STRING_FIELDS = ["country_code", "country_name", "region_code", "region_name", "city", "zip_code", "time_zone"]
DOUBLE_FIELDS = ["latitude", "longitude"]
INT_FIELDS = ["metro_code"]
GEO_FIELDS = STRING_FIELDS + DOUBLE_FIELDS + INT_FIELDS

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

DECODED_COLUMNS = ["response_id", "ip", "fetched_at", "body_ip"] + GEO_FIELDS
CACHE_COLUMNS = ["ip", "response_id", "fetched_at"] + GEO_FIELDS
CACHE_SCHEMA = ", ".join(["ip string", "response_id bigint", "fetched_at timestamp", *[f"{c} string" for c in STRING_FIELDS],
                          *[f"{c} double" for c in DOUBLE_FIELDS], *[f"{c} int" for c in INT_FIELDS]])


def _field(v: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(v, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def _typed(v: Column, name: str, kind: str) -> Column:
    value, jtype = _field(v, name)
    if kind == "string":
        return F.when(jtype == "STRING", F.try_variant_get(value, "$", "string"))
    if kind == "double":
        return F.when(jtype.rlike(_NUMBER_TYPE), F.try_variant_get(value, "$", "double"))
    number = F.try_variant_get(value, "$", "double")
    return F.when(jtype.rlike(_NUMBER_TYPE) & (number == F.floor(number)), F.try_variant_get(value, "$", "int"))


def decode_geo_responses(responses: DataFrame) -> DataFrame:
    """One typed geo record per answer with status 200 whose body is a JSON object.

    Strings stay as written (zip codes keep leading zeros), latitude and longitude are doubles and
    metro_code an integer (an integral JSON number); a missing key, JSON null or a value of another JSON type gives null.
    body_ip is the body's own ip field; ``ip`` is the address that was looked up. A body that has a key
    twice leaves open which value holds, so it gives no record.
    """
    # The parser ignores what follows a complete value; inside brackets and as a field's value it can't.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"x":'), "body", F.lit("}"))).isNotNull()
    parsed = responses.where((F.col("http_status") == 200) & whole).select(
        "response_id", "ip", "fetched_at", F.try_parse_json("body").alias("_v"))
    objects = parsed.where(F.schema_of_variant("_v").startswith("OBJECT"))
    v = F.col("_v")
    return objects.select(
        "response_id", "ip", "fetched_at",
        _typed(v, "ip", "string").alias("body_ip"),
        *[_typed(v, f, "string").alias(f) for f in STRING_FIELDS],
        *[_typed(v, f, "double").alias(f) for f in DOUBLE_FIELDS],
        *[_typed(v, f, "int").alias(f) for f in INT_FIELDS],
    )


def latest_per_ip(records: DataFrame) -> DataFrame:
    """Keep, per ip, the record with the greatest fetched_at, ties by greater response_id."""
    rec = F.struct(*[F.col(c) for c in CACHE_COLUMNS[1:]])
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    latest = records.groupBy("ip").agg(F.max_by(rec, order).alias("_r"))
    return latest.select("ip", *[F.col("_r")[c].alias(c) for c in CACHE_COLUMNS[1:]])


def current_geo_records(responses: DataFrame) -> DataFrame:
    """The geo cache built from scratch: per ip, its latest usable answer."""
    return latest_per_ip(decode_geo_responses(responses).select(*CACHE_COLUMNS))


def ip_geo_enrich(per_ip: DataFrame, cache: DataFrame) -> DataFrame:
    """Every (ip, requests) row with its current geo fields; unknown addresses keep null fields.

    Both sides hold one row per address, so the join is unskewed; AQE turns it into a broadcast
    join at run time when the cache turns out small.
    """
    return per_ip.join(cache.select("ip", *GEO_FIELDS), "ip", "left").select("ip", "requests", *GEO_FIELDS)


def frequent_ip_geo_report(reqs: DataFrame, cache: DataFrame, threshold: int = reports.FREQUENT_THRESHOLD,
                           limit: int = reports.REPORT_ROWS) -> DataFrame:
    """The report's frequent addresses (top ``limit`` above ``threshold``) with their geo records.

    The list has at most ``limit`` rows, so the cache is first cut down to those addresses with a
    semi join, and that cut (at most ``limit`` rows, one per address) is broadcast.
    """
    top = reports.top_frequent_ips(reqs, threshold, limit)
    known = cache.select("ip", *GEO_FIELDS).join(F.broadcast(top.select("ip")), "ip", "left_semi")
    return (top.join(F.broadcast(known), "ip", "left")
            .select("ip", "requests", *GEO_FIELDS).orderBy("ip"))


def country_request_counts(enriched: DataFrame) -> DataFrame:
    """Per country_code (null for unknown): requests summed over its addresses and distinct_ips."""
    return enriched.groupBy("country_code").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("distinct_ips"))


def pending_geo_lookups(reqs: DataFrame, cache: DataFrame, responses: DataFrame,
                        threshold: int = reports.FREQUENT_THRESHOLD) -> DataFrame:
    """Frequent addresses without a current record, with their failed attempts and the last one's time."""
    frequent = reports.frequent_ips(reqs, threshold)
    missing = frequent.join(cache.select("ip"), "ip", "left_anti")
    attempts = responses.groupBy("ip").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"))
    return missing.join(attempts, "ip", "left").select(
        "ip", "requests", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"), "last_attempt")
