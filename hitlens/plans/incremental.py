"""Incremental ingestion of shipped log files in repeated runs.

Each run takes the files that arrived up to its cut-off and are not yet recorded as processed,
in arrival order (arrived_at, then file_name). A run first writes its parsed requests and rejected
lines under ``data/run=N`` and then commits by writing its file list under ``manifest/run=N``;
only runs with a committed manifest are read. A run that stops before its commit is simply run
again: it computes the same run number, overwrites its data folder and commits. So every line of
a processed file is stored exactly once, whatever the stops and cut-offs.

Lines laid out by day of arrival (``lay_out_by_arrival``) let a run read the days of its new files only,
however long the history is.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import ingest
from hitlens.session import work_dir
from hitlens.sources import sinks, tables, versioned

#: Files that the manifest lacks arrive last.
LAST = datetime.datetime(9999, 1, 1, tzinfo=datetime.timezone.utc)


def with_unlisted_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``files`` and, with no server, the files that only ``lines`` name."""
    unlisted = lines.select("file_name").distinct().join(files, "file_name", "left_anti")
    return files.select("file_name", "server", "arrived_at").unionByName(
        unlisted.select("file_name", F.lit(None).cast("string").alias("server"), F.lit(LAST).alias("arrived_at")))


def _arrival_day(arrived_at: str) -> Column:
    """The UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(arrived_at) / 86_400).cast("int"))


def lay_out_by_arrival(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write the lines of ``files`` to ``folder``, partitioned by ``arrived_on``, and read them back."""
    days = files.select("file_name", _arrival_day("arrived_at").alias("arrived_on"))
    lines.join(days, "file_name").select("line_no", "file_name", "value", "arrived_on").write.partitionBy("arrived_on").parquet(folder)
    return lines.sparkSession.read.schema("line_no bigint, file_name string, value string, arrived_on date").parquet(folder)


def _manifest(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return versioned.read_batches(spark, f"{state_dir}/manifest")


def processed_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """file_name, run, status ('read' or 'skipped') of every committed file."""
    return _manifest(spark, state_dir)


def run_once(spark: SparkSession, lines: DataFrame, files: DataFrame, state_dir: str, cutoff, stop_before_commit: bool = False,
             store=None) -> int:
    """Process files that arrived up to ``cutoff`` and are not yet committed; return the run number
    (0 when there was nothing to do). Of ``lines`` with an ``arrived_on`` only the days of new files are read.
    ``stop_before_commit`` leaves the run uncommitted, as a stop
    after the data write would. ``store(lines, folder)`` writes the run's data; by default requests and
    rejected lines."""
    runs = versioned.committed(spark, f"{state_dir}/manifest", "batch")
    run_no = (runs[-1] + 1) if runs else 1
    done = _manifest(spark, state_dir)
    pending = files.where(F.col("arrived_at") <= F.lit(cutoff)).select("file_name", "arrived_at")
    if done is not None:
        pending = pending.join(done.select("file_name"), "file_name", "left_anti")
    pending = pending.withColumn("status", F.when(tables.is_log_file("file_name"), "read").otherwise("skipped"))
    pending = pending.checkpoint()
    if pending.isEmpty():
        return 0
    if "arrived_on" in lines.columns:
        days = [r[0] for r in pending.select(_arrival_day("arrived_at")).distinct().collect()]  # the days since the run before
        lines = lines.where(F.col("arrived_on").isin(days)).drop("arrived_on")
    to_read = lines.join(pending.where(F.col("status") == "read").select("file_name"), "file_name", "left_semi")
    data = versioned.folder(f"{state_dir}/data", run_no, "batch")
    if store:
        store(to_read, data)
    else:
        sinks.write_ingested(spark, to_read, data, mode="overwrite")
    if stop_before_commit:
        return run_no
    versioned.commit(pending.withColumn("run", F.lit(run_no)), f"{state_dir}/manifest", run_no, "batch")
    return run_no


def committed_data(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """What all committed runs stored."""
    runs = versioned.committed(spark, f"{state_dir}/manifest", "batch")
    if not runs:
        return None
    return (spark.read.option("basePath", f"{state_dir}/data")
            .parquet(*[versioned.folder(f"{state_dir}/data", r, "batch") for r in runs]))


def ingested_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    data = committed_data(spark, state_dir)
    if data is None:
        return spark.createDataFrame([], "line_no bigint, file_name string, ip string, client_id string, user_id string, "
                                         "ts_raw string, ts timestamp, method string, endpoint string, protocol string, "
                                         "status int, content_size bigint")
    return data.where(F.col("outcome") == sinks.PARSED).select(*ingest.REQUEST_COLUMNS)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    data = committed_data(spark, state_dir)
    if data is None:
        return None
    return data.where(F.col("outcome") != sinks.PARSED).select(
        "line_no", "file_name", "value", F.col("outcome").alias("reason"))


def arrival_cutoffs(files: DataFrame, runs: int) -> list:
    """``runs`` cut-off times spreading the arrivals evenly (the last one covers every file); none without files."""
    epochs = files.select(F.unix_micros("arrived_at").cast("double").alias("t"))
    last = files.agg(F.max("arrived_at")).collect()[0][0]
    if last is None:
        return []
    qs = epochs.approxQuantile("t", [i / runs for i in range(1, runs)], 0.001)
    return [datetime.datetime.fromtimestamp(q / 1e6, tz=datetime.timezone.utc) for q in qs] + [last]


def incremental_log_ingest(spark: SparkSession, base: str, state_dir: str | None = None, runs: int = 4) -> DataFrame:
    """Ingest the shipped files in ``runs`` runs with rising cut-offs, then those the manifest lacks; return the stored requests.

    The lines are laid out by day of arrival first, so that each run reads its own days.
    """
    state_dir = state_dir or work_dir(spark, "incremental")
    listed, lines = tables.table(spark, base, "log_files"), tables.log_lines(spark, base)
    files = with_unlisted_files(lines, listed)
    landed = lay_out_by_arrival(tables.readable_log_lines(spark, base), files, work_dir(spark, "landed-lines"))
    for cutoff in [*arrival_cutoffs(listed, runs), LAST]:
        run_once(spark, landed, files, state_dir, cutoff)
    return ingested_requests(spark, state_dir)
