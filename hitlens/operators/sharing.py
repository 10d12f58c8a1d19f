"""Logs for sharing: client addresses become numbers, users and query strings go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions import text
from hitlens.session import Scratch


# The names of so many clients are sent to every executor (about 200 MB).
SENT_CLIENTS = 2_000_000


def numbered(rows: DataFrame, order: str, scratch: Scratch) -> DataFrame:
    """``rows`` with ``number``, counting from 1 in order of ``order``, which must have no value twice.

    Rows are sorted across all tasks and counted in each; a task's numbers then begin after those before it.
    """
    sorted_rows = scratch.keep(rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33).alias("_part")  # the upper bits are the task's number
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_part", before.alias("_before"))  # a row for each task
    number = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return sorted_rows.select("*", part).join(F.broadcast(starts), "_part").select(*rows.columns, number.alias("number"))


def anonymized_lines(reqs: DataFrame, scratch: Scratch) -> DataFrame:
    """line_no, line: requests as log lines that name no client.

    Addresses become client-1, client-2 and so on, in order of their first line; client and user become
    '-'; what follows the first '?' of a path is cut. The lines parse like any other log.
    """
    firsts = reqs.groupBy("ip").agg(F.min("line_no").alias("first"))
    clients = scratch.keep(numbered(firsts, "first", scratch).select("ip", F.concat(F.lit("client-"), "number").alias("client")))
    if clients.count() <= SENT_CLIENTS:
        clients = F.broadcast(clients)  # so the lines of a busy client aren't gathered in one task
    mark = F.instr("endpoint", "?")
    path = F.when(mark > 0, F.substring(F.col("endpoint"), F.lit(1), mark)).otherwise(F.col("endpoint"))
    return reqs.join(clients, "ip").select("line_no", text.log_line(
        F.col("client"), F.lit("-"), F.lit("-"), F.col("ts_raw"), F.col("method"), path, F.col("protocol"), F.col("status"), F.col("content_size")).alias("line"))
