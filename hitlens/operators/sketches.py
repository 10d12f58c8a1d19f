"""Bounded-memory estimates over very large logs, from Spark's mergeable sketches.

* ``approx_distinct_ips``: HyperLogLog++ (``approx_count_distinct``); repeats of a value never change a
  register, so repeated requests cannot raise the estimate.
* ``heavy_hitters``: frequent-items summaries (``approx_top_k``), one per task, merged in one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch (1%: a 5% error is five standard errors).
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.005
# Values a summary tracks; a count is off by at most about 3.5 / HEAVY_TRACKED of all rows.
HEAVY_TRACKED = 16384


def approx_distinct_ips(reqs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: distinct_ips, an estimate of the number of distinct addresses."""
    return reqs.agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("distinct_ips"))


def heavy_hitters(df: DataFrame, column: str, share: float = HEAVY_SHARE, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """``column`` values whose count is at least ``share`` of all rows, with approximate counts.

    Every value with at least share * N rows is reported, and none with fewer than 0.9 * share * N.
    Fewer than 1.1 / share values can reach that, so the summary is asked for no more.
    """
    most = math.ceil(1.25 / share)
    top = df.agg(F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.95 * share * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").cast("bigint").alias("requests")))
