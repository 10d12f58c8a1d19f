"""How clients move through a site and whether they come back.

As in ``clients``, an address may send a third of all requests, so its requests are first dealt out by
stretches of time, and only what a stretch begins and ends with is looked at together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.operators.clients import VISIT_GAP


def page_transitions(reqs: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """from_page, to_page, transitions, clients, share: how often a request for one page follows one for another.

    Both requests are of one visit (see ``clients.client_visits``) with none between them. A page is the
    path without its query string. clients counts the addresses, and share is the part of all
    transitions from from_page. Requests within a stretch of ``gap`` seconds are always of one visit.
    """
    at = F.unix_micros("ts")
    moments = reqs.where("ts IS NOT NULL").select(
        "ip", "line_no", at.alias("at"), F.substring_index("endpoint", "?", 1).alias("page"), (at - F.pmod(at, F.lit(gap * 1_000_000))).alias("stretch"))
    order = Window.partitionBy("ip", "stretch").orderBy("at", "line_no")
    inside = moments.select("ip", F.col("page").alias("from_page"), F.lead("page").over(order).alias("to_page")).where("to_page IS NOT NULL")
    place = F.struct("at", "line_no")
    edges = moments.groupBy("ip", "stretch").agg(
        F.min("at").alias("begins"), F.max("at").alias("ends"), F.min_by("page", place).alias("first"), F.max_by("page", place).alias("last"))
    by_time = Window.partitionBy("ip").orderBy("stretch")
    across = edges.select(
        "ip", F.lag("last").over(by_time).alias("from_page"), F.col("first").alias("to_page"), (F.col("begins") - F.lag("ends").over(by_time)).alias("silence"))
    steps = inside.unionByName(across.where(F.col("silence") <= gap * 1_000_000).drop("silence"))
    counts = steps.groupBy("from_page", "to_page", "ip").agg(F.count(F.lit(1)).alias("n")).groupBy("from_page", "to_page").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("clients"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_page")))


def client_retention(reqs: DataFrame) -> DataFrame:
    """first_week, weeks_later, clients, new_clients: how many clients first seen in a week send requests in later weeks.

    Weeks begin on Monday, 00:00 UTC. new_clients counts all clients of first_week. An address is
    reduced to the set of its weeks, which the clock bounds.
    """
    day = F.floor(F.unix_seconds("ts") / 86_400)
    week = (day - F.pmod(day + 3, F.lit(7))).cast("int")  # day 0 was a Thursday
    weeks = reqs.where("ts IS NOT NULL").groupBy("ip").agg(F.min(week).alias("first"), F.collect_set(week).alias("weeks"))
    seen = weeks.select("first", F.explode("weeks").alias("week")).groupBy("first", "week").agg(F.count(F.lit(1)).alias("clients"))
    new = F.max(F.when(F.col("first") == F.col("week"), F.col("clients"))).over(Window.partitionBy("first"))  # a row for each later week
    return seen.select(F.date_from_unix_date("first").alias("first_week"), ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_later"),
                       "clients", new.alias("new_clients"))
