"""What each client address does over time: visits, peak rates and kinds of behaviour.

An address may send a third of all requests, so its requests never meet in one task as they are.
Visits and peak rates first reduce them to stretches of time, whose number the clock bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.operators import vectors

VISIT_GAP = 30 * 60
PEAK_WINDOW = 60
FEATURES = ["log_requests", "failed_share", "empty_share", "endpoint_share"]


def _stretch(seconds: int):
    """Start of the stretch of so many seconds that ``ts`` lies in, in microseconds."""
    at = F.unix_micros("ts")
    return at - F.pmod(at, F.lit(seconds * 1_000_000))


def client_visits(reqs: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """ip, started_at, ended_at, requests, bytes, entry_endpoint, exit_endpoint: one row per visit.

    A visit ends when the address stays silent for more than ``gap`` seconds. Requests within one
    stretch of ``gap`` seconds always belong together, so each stretch is summed up before stretches
    are joined to visits. Requests without a time are left out; of equal times the lower line_no is first.
    """
    order = F.struct("ts", "line_no")
    stretches = reqs.where("ts IS NOT NULL").groupBy("ip", _stretch(gap).alias("stretch")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"),
        F.min_by("endpoint", order).alias("entry_endpoint"), F.max_by("endpoint", order).alias("exit_endpoint"))
    by_time = Window.partitionBy("ip").orderBy("started_at")
    silence = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time))
    begins = stretches.withColumn("begins", F.coalesce((silence > gap * 1_000_000).cast("int"), F.lit(1)))
    return begins.withColumn("visit", F.sum("begins").over(by_time)).groupBy("ip", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"), F.min_by("entry_endpoint", "started_at").alias("entry_endpoint"),
        F.max_by("exit_endpoint", "started_at").alias("exit_endpoint")).drop("visit")


def client_peak_rates(reqs: DataFrame, window: int = PEAK_WINDOW) -> DataFrame:
    """ip, peak_requests, peak_at: the most requests of an address within ``window`` seconds, and the first time it happened.

    The span may begin at any request. Each moment is counted once and laid into its own stretch of
    time and the one before, so a span that begins in a stretch finds all it covers there.
    """
    long = window * 1_000_000
    moments = reqs.where("ts IS NOT NULL").groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
    own = _stretch(window)
    laid = moments.select("ip", "n", F.unix_micros("ts").alias("at"), F.explode(F.array(own, own - long)).alias("stretch"))
    span = Window.partitionBy("ip", "stretch").orderBy("at").rangeBetween(0, long - 1)
    rates = laid.withColumn("inside", F.sum("n").over(span)).where(F.col("at") < F.col("stretch") + long)
    peak = rates.groupBy("ip").agg(F.max(F.struct("inside", (-F.col("at")).alias("back"))).alias("peak"))
    return peak.select("ip", F.col("peak.inside").alias("peak_requests"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"))


def client_features(reqs: DataFrame) -> DataFrame:
    """ip, requests and FEATURES: log of requests, shares of failed and empty answers, different endpoints by requests."""
    per_path = reqs.groupBy("ip", "endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") >= 400, 1)).alias("failed"),
        F.count(F.when(F.col("content_size") == 0, 1)).alias("empty"))
    sums = per_path.groupBy("ip").agg(F.sum("n").alias("requests"), *[F.sum(c).alias(c) for c in ("failed", "empty")], F.count(F.lit(1)).alias("endpoints"))
    return sums.select("ip", "requests", F.log("requests").alias("log_requests"), *[
        (F.col(c) / F.col("requests")).alias(name) for c, name in zip(("failed", "empty", "endpoints"), FEATURES[1:], strict=True)])


def client_behavior_clusters(features: DataFrame, k: int = vectors.K) -> DataFrame:
    """cluster_no, center, clients, requests, cost: k-means of ``client_features``, each scaled to mean 0 and deviation 1.

    ``features`` is read several times, so it should be a stored table. A constant feature counts as 0.
    """
    spread = features.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    if not spread["n"]:
        return features.sparkSession.createDataFrame([], "cluster_no int, center array<double>, clients bigint, requests bigint, cost double")
    scaled = [(F.col(c) - spread[f"mean_{c}"]) / spread[f"dev_{c}"] if spread[f"dev_{c}"] > 1e-12 else F.lit(0.0) for c in FEATURES]
    points = features.select("ip", "requests", F.array(*scaled).alias("features"))
    model = vectors.fit_kmeans(points, k=k)
    sums = vectors.labelled(model, points, "ip").join(points.select("ip", "requests"), "ip").groupBy("cluster_no").agg(F.sum("requests").alias("requests"))
    return vectors.cluster_report(model, points, "ip").join(F.broadcast(sums), "cluster_no", "left").select(  # a row for each cluster
        "cluster_no", "center", F.col("members").alias("clients"), F.coalesce("requests", F.lit(0)).alias("requests"), "cost")
