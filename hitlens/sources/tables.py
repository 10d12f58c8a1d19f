"""Readers of the shipped Parquet tables, by folder and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File name endings of shipped log files that are read as logs (case-sensitive).
LOG_FILE_SUFFIXES = (".log", ".txt", ".data")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def is_log_file(file_name) -> "F.Column":
    """True for names ending in '.log', '.txt' or '.data' (case-sensitive); '.log.1', '.bak' are not logs."""
    cond = None
    for suffix in LOG_FILE_SUFFIXES:
        term = F.col(file_name).endswith(suffix) if isinstance(file_name, str) else file_name.endswith(suffix)
        cond = term if cond is None else cond | term
    return cond


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    """All physical lines of shipped files: line_no, file_name, value."""
    return table(spark, base, "log_lines")


def readable_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the files that are read as logs ('.log', '.txt', '.data')."""
    return log_lines(spark, base).where(is_log_file("file_name"))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the log text files in folder ``path`` and its subfolders: file_name, line_no, value.

    Only '*.log', '*.txt' and '*.data' files are read. file_name is relative to ``path``; line_no is the
    line's place in its file, from 1. Large files are read in pieces: the lines of each piece are
    numbered where they are read, and shifted by the number of lines in the pieces before.
    """
    lines = (
        spark.read.option("pathGlobFilter", "*.{log,txt,data}").option("recursiveFileLookup", "true").text(path)
        .select(F.monotonically_increasing_id().alias("_id"), F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_block_start").alias("_start"), "value"))
    pieces = lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("_path", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()
    full = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    name = F.substring(full, F.instr(full, root) + len(root) + 1, F.length(full))
    return lines.join(shifts, ["_path", "_start"]).select(name.alias("file_name"), (F.col("_id") + F.col("_shift")).alias("line_no"), "value")
