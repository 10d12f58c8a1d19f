"""The geo cache as a Parquet table keyed by ip, in buckets of addresses.

A merge writes the buckets that new answers touch and leaves the files of the others as they are. Each
version names, for every bucket, the version that wrote it last, and counts once that list is written;
so an interrupted merge is never read. The merge keeps the latest usable answer per address (an
associative, commutative choice), so merging batches in any order or again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import geo
from hitlens.session import Scratch
from hitlens.sources import versioned

#: Buckets of a table; all merges into one table must use the same number.
BUCKETS = 32


def _places(spark: SparkSession, table_dir: str, version: int) -> dict[int, int]:
    """The version that holds each bucket as of ``version``."""
    return {r.bucket: r.version for r in spark.read.parquet(versioned.folder(f"{table_dir}/buckets", version)).collect()}


def _read(spark: SparkSession, table_dir: str, places: dict[int, int]) -> DataFrame:
    schema = spark.createDataFrame([], geo.CACHE_SCHEMA)
    paths = [f"{versioned.folder(f'{table_dir}/data', v)}/bucket={b}" for b, v in sorted(places.items())]
    return spark.read.schema(schema.schema).parquet(*paths) if paths else schema


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version of the table; None before the first merge."""
    versions = versioned.committed(spark, f"{table_dir}/buckets")
    return _read(spark, table_dir, _places(spark, table_dir, versions[-1])) if versions else None


def merge_into(spark: SparkSession, table_dir: str, responses: DataFrame, version: int | None = None) -> DataFrame:
    """Merge raw answers into the newest committed version below ``version`` and commit ``version``
    (by default the next number). Committing a version that exists already changes nothing."""
    versions = versioned.committed(spark, f"{table_dir}/buckets")
    if version is not None and version in versions:
        return _read(spark, table_dir, _places(spark, table_dir, version))
    base = [v for v in versions if version is None or v < version]
    target = version if version is not None else ((versions[-1] + 1) if versions else 1)
    places = _places(spark, table_dir, base[-1]) if base else {}
    scratch = Scratch(spark, "geo-merge")
    bucket = F.pmod(F.xxhash64("ip"), F.lit(BUCKETS)).cast("int").alias("bucket")
    incoming = scratch.keep(geo.current_geo_records(responses).select("*", bucket))
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]  # at most BUCKETS
    if touched:
        old = _read(spark, table_dir, {b: v for b, v in places.items() if b in touched})
        merged = geo.latest_per_ip(old.unionByName(incoming.drop("bucket"))).select("*", bucket)
        versioned.commit(merged.hint("rebalance", "bucket"), f"{table_dir}/data", target, partition_by=["bucket"])
    places |= dict.fromkeys(touched, target)
    versioned.commit(spark.createDataFrame(list(places.items()), "bucket int, version int").coalesce(1), f"{table_dir}/buckets", target)
    scratch.close()
    return _read(spark, table_dir, places)
