"""Parsing of log lines into typed requests, with every unparseable line set aside.

``parse_lines`` is a single projection over the lines: one ``rlike`` and one ``regexp_replace``
per line, then casts. ``requests`` and ``rejected`` are the two exact complements of it, so a
line is never lost: every line read lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions import grammar

REQUEST_COLUMNS = [
    "line_no", "file_name", "ip", "client_id", "user_id", "ts_raw", "ts",
    "method", "endpoint", "protocol", "status", "content_size",
]
REJECTED_COLUMNS = ["line_no", "file_name", "value", "reason"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines (line_no, file_name, value) with the parsed request fields and a rejection reason.

    ``reason`` is null for a request, 'no_match' when the line lacks the grammar's shape and
    'bad_size' when it has the shape but the size is neither '-' nor a signed 64-bit integer.
    A bad date keeps the request with a null ``ts``.
    """
    fields = grammar.line_fields(F.col("value"))
    # Exploding a one-element array is a projection barrier: the regex runs once per line instead of
    # being inlined into every field and filter that reads it.
    parsed = lines.select(
        "line_no", "file_name", "value",
        F.explode(F.array(F.when(grammar.line_matches(F.col("value")), fields))).alias("_f"),
    )
    size = grammar.size_value(F.col("_f")[8])
    out = parsed.select(
        "line_no", "file_name", "value",
        *[F.col("_f")[i].alias(name) for i, name in enumerate(grammar.FIELD_NAMES[:7])],
        F.col("_f")[7].cast("int").alias("status"),
        size.alias("content_size"),
        F.when(F.col("_f").isNull(), F.lit("no_match"))
        .when(size.isNull(), F.lit("bad_size")).alias("reason"),
    )
    return out.withColumn("ts", grammar.request_timestamp(F.col("ts_raw")))


def requests(lines: DataFrame) -> DataFrame:
    """Parsed requests of the given lines, one row per parseable line, repeats kept."""
    return parse_lines(lines).where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def rejected(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with reason 'no_match' or 'bad_size'."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def quality_by_file(all_lines: DataFrame, is_read) -> DataFrame:
    """Per shipped file: whether it is read, and how many of its lines were read, parsed and rejected.

    One aggregation over the parsed lines; files that are not read report zeros for the last four
    counts. ``is_read`` is a boolean column expression of file_name.
    """
    parsed = parse_lines(all_lines.where(is_read)).select("file_name", "reason", "ts")
    per_read_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
        F.count(F.when(F.col("reason") == "no_match", 1)).alias("no_match"),
        F.count(F.when(F.col("reason") == "bad_size", 1)).alias("bad_size"),
        F.count(F.when(F.col("reason").isNull() & F.col("ts").isNull(), 1)).alias("null_ts"),
    ).withColumn("is_read", F.lit(True))
    zero = F.lit(0).cast("bigint")
    per_other_file = (
        all_lines.where(~is_read).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        .select("file_name", F.lit(False).alias("is_read"), "lines",
                zero.alias("parsed"), zero.alias("no_match"), zero.alias("bad_size"), zero.alias("null_ts"))
    )
    cols = ["file_name", "is_read", "lines", "parsed", "no_match", "bad_size", "null_ts"]
    return per_read_file.select(*cols).unionByName(per_other_file.select(*cols))
