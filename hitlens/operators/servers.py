"""What the log tells about the servers: silences, and what a cache in front of them would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_GAP = 30 * 60
LIFETIME = 60 * 60


def server_log_gaps(reqs: DataFrame, files: DataFrame, min_gap: int = MIN_GAP) -> DataFrame:
    """server, last_before, first_after, seconds: spans of more than ``min_gap`` seconds without a request.

    A request belongs to the server of its file in ``files``; those of unlisted files form one null server.
    No gap fits into a stretch of ``min_gap`` seconds, so each stretch is reduced to its first and last
    request before stretches are compared.
    """
    at = F.unix_micros("ts")
    stretch = (at - F.pmod(at, F.lit(min_gap * 1_000_000))).alias("stretch")
    per_file = reqs.where("ts IS NOT NULL").groupBy("file_name", stretch).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    busy = per_file.join(files.select("file_name", "server"), "file_name", "left").groupBy("server", "stretch").agg(
        F.min("first").alias("first_after"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("server").orderBy("stretch"))
    gaps = busy.select("server", before.alias("last_before"), "first_after")
    silence = F.unix_micros("first_after") - F.unix_micros("last_before")
    return gaps.where(silence > min_gap * 1_000_000).withColumn("seconds", F.floor(silence / 1_000_000).cast("bigint"))


def cache_savings(reqs: DataFrame, lifetime: int = LIFETIME) -> DataFrame:
    """endpoint, requests, hits, saved_bytes: what a cache that keeps answers for ``lifetime`` seconds would serve.

    Only successful GET requests with a time count. A request is a hit if the latest answer stored is
    younger than ``lifetime``; otherwise it stores a new one. Requests of one moment are summed up first,
    so a path has at most one item for each moment of the log, and these are gone through in order of time.
    """
    wanted = reqs.where("method = 'GET' AND status = 200 AND ts IS NOT NULL")
    size = F.col("content_size").cast("decimal(38,0)")
    moments = wanted.groupBy("endpoint", F.unix_micros("ts").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"), F.min_by(size, "line_no").alias("first"))
    listed = moments.groupBy("endpoint").agg(F.sum("n").alias("requests"), F.array_sort(F.collect_list(F.struct("at", "n", "bytes", "first"))).alias("moments"))
    zero = F.lit(0).cast("decimal(38,0)")
    start = F.struct(F.lit(None).cast("bigint").alias("stored"), F.lit(0).cast("bigint").alias("hits"), zero.alias("saved"))

    def step(state, moment):
        fresh = F.coalesce(moment["at"] - state["stored"] < lifetime * 1_000_000, F.lit(False))
        return F.struct(
            F.when(fresh, state["stored"]).otherwise(moment["at"]).alias("stored"),
            (state["hits"] + moment["n"] - F.when(fresh, 0).otherwise(1)).cast("bigint").alias("hits"),
            (state["saved"] + moment["bytes"] - F.when(fresh, zero).otherwise(moment["first"])).cast("decimal(38,0)").alias("saved"))

    return listed.select("endpoint", "requests", F.aggregate("moments", start, step).alias("cache")).select(
        "endpoint", "requests", "cache.hits", F.col("cache.saved").alias("saved_bytes"))
