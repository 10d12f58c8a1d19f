"""Geolocation jobs: decoding answers, maintaining the current-record table, enrichment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import geo, regions, reports
from hitlens.plans.log_jobs import parsed_requests
from hitlens.session import work_dir
from hitlens.sources import geo_store, tables


def geo_responses(spark: SparkSession, base: str) -> DataFrame:
    return tables.table(spark, base, "geo_responses")


def decode_geo_responses(spark: SparkSession, base: str) -> DataFrame:
    return geo.decode_geo_responses(geo_responses(spark, base))


def upsert_geo_cache(spark: SparkSession, base: str, cache_dir: str | None = None) -> DataFrame:
    """Merge all answers into the cache table at ``cache_dir`` (a fresh one if not given); return it."""
    cache_dir = cache_dir or work_dir(spark, "geo-cache")
    return geo_store.merge_into(spark, cache_dir, geo_responses(spark, base))


def current_records(spark: SparkSession, base: str) -> DataFrame:
    return geo.current_geo_records(geo_responses(spark, base))


def ip_geo_enrich(spark: SparkSession, base: str) -> DataFrame:
    return geo.ip_geo_enrich(reports.requests_per_ip(parsed_requests(spark, base)), current_records(spark, base))


def frequent_ip_geo_report(spark: SparkSession, base: str) -> DataFrame:
    return geo.frequent_ip_geo_report(parsed_requests(spark, base), current_records(spark, base))


def country_request_counts(spark: SparkSession, base: str) -> DataFrame:
    return geo.country_request_counts(ip_geo_enrich(spark, base))


def pending_geo_lookups(spark: SparkSession, base: str) -> DataFrame:
    return geo.pending_geo_lookups(parsed_requests(spark, base), current_records(spark, base), geo_responses(spark, base))


def daily_region_traffic(spark: SparkSession, base: str) -> DataFrame:
    return regions.daily_region_traffic(parsed_requests(spark, base), geo_responses(spark, base))
