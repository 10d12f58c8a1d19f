"""Daily traffic per web server, kept current while log files arrive.

Each run reads the files that arrived since the run before and stores their sums per day, server and
address, committed as in ``incremental``. The table is the total of all committed runs, so a late line
changes the day in its stamp, an address counts once a day however many files name it, and nothing
stored earlier is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import ingest
from hitlens.plans import incremental
from hitlens.session import work_dir
from hitlens.sources import tables

_SUMS = ["requests", "server_errors", "bytes"]


def refresh_once(spark: SparkSession, lines: DataFrame, files: DataFrame, state_dir: str, cutoff, stop_before_commit: bool = False) -> int:
    """Add the files that arrived up to ``cutoff`` and are not in the table yet; return the run's number, 0 if there were none."""

    def store(new_lines: DataFrame, folder: str) -> None:
        reqs = ingest.requests(new_lines).join(files.select("file_name", "server"), "file_name", "left")
        reqs.groupBy(F.to_date(F.date_trunc("day", "ts")).alias("day"), "server", "ip").agg(
            F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
            F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes")).write.mode("overwrite").parquet(folder)

    return incremental.run_once(spark, lines, files, state_dir, cutoff, stop_before_commit, store)


def daily_traffic(spark: SparkSession, state_dir: str) -> DataFrame:
    """day (UTC), server, requests, distinct_ips, server_errors, bytes over all committed runs."""
    sums = incremental.committed_data(spark, state_dir)
    if sums is None:
        return spark.createDataFrame([], "day date, server string, requests bigint, distinct_ips bigint, server_errors bigint, bytes decimal(38,0)")
    per_ip = sums.groupBy("day", "server", "ip").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return per_ip.groupBy("day", "server").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("distinct_ips"), F.sum("server_errors").alias("server_errors"),
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"))


def refresh_daily_traffic(spark: SparkSession, base: str, state_dir: str | None = None, runs: int = 4) -> DataFrame:
    """Bring the table up to date in ``runs`` runs with rising cut-offs and return it."""
    state_dir = state_dir or work_dir(spark, "daily-traffic")
    lines, listed = tables.readable_log_lines(spark, base), tables.table(spark, base, "log_files")
    files = incremental.with_unlisted_files(lines, listed)
    landed = incremental.lay_out_by_arrival(lines, files, work_dir(spark, "landed-lines"))
    for cutoff in [*incremental.arrival_cutoffs(listed, runs), incremental.LAST]:
        refresh_once(spark, landed, files, state_dir, cutoff)
    return daily_traffic(spark, state_dir)
