"""Reports over parsed requests: addresses, status codes and response sizes.

Every report is one aggregation (partial aggregation runs before the shuffle, so a hot address
costs one row per task, not one row per request). Limits are part of a report's definition and
always come with a total order, so they plan as a top-k and are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Defaults of the loaded-log report: addresses with more than this many requests are frequent,
# and each list shows at most this many rows.
FREQUENT_THRESHOLD = 30
REPORT_ROWS = 100


def requests_per_ip(reqs: DataFrame) -> DataFrame:
    """ip, requests: request count per exact address string."""
    return reqs.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def frequent_ips(reqs: DataFrame, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """ip, requests for every address with strictly more than ``threshold`` requests."""
    return requests_per_ip(reqs).where(F.col("requests") > F.lit(threshold))


def top_frequent_ips(reqs: DataFrame, threshold: int = FREQUENT_THRESHOLD, limit: int | None = REPORT_ROWS) -> DataFrame:
    """The ``limit`` frequent addresses with most requests, ties by ip ascending."""
    out = frequent_ips(reqs, threshold).orderBy(F.col("requests").desc(), F.col("ip"))
    return out.limit(limit) if limit is not None else out


def distinct_ip_count(reqs: DataFrame) -> DataFrame:
    """One row: distinct_ips and requests over the whole log."""
    return requests_per_ip(reqs).agg(
        F.count(F.lit(1)).alias("distinct_ips"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )


def status_counts(reqs: DataFrame) -> DataFrame:
    """status, requests: request count per status code."""
    return reqs.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def clean_requests(reqs: DataFrame) -> DataFrame:
    """Requests kept for similarity: status 200 or a non-zero size (a '-' size counts as 0)."""
    return reqs.where((F.col("status") == 200) | (F.col("content_size") != 0))


def cleaned_count(reqs: DataFrame) -> DataFrame:
    """One row: cleaned, the number of requests left by ``clean_requests``."""
    return clean_requests(reqs).agg(F.count(F.lit(1)).alias("cleaned"))


def traffic_summary(reqs: DataFrame, positive_only: bool = False) -> DataFrame:
    """One row: minimum, average (sum div count, truncated toward zero) and maximum of content_size.

    Zero sizes count unless ``positive_only``. With no rows all three are null.
    """
    src = reqs.where(F.col("content_size") > 0) if positive_only else reqs
    return src.agg(
        F.min("content_size").alias("minimum"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max("content_size").alias("maximum"),
    ).select(
        "minimum",
        F.when(F.col("_n") > 0, F.expr("_sum div _n")).alias("average"),
        "maximum",
    )


def traffic_stats(reqs: DataFrame, positive_only: bool = False) -> DataFrame:
    """Three rows label, value: 'minimum', 'average' and 'maximum' of content_size."""
    return traffic_summary(reqs, positive_only).unpivot(
        [], ["minimum", "average", "maximum"], "label", "value")


def traffic_text(reqs: DataFrame) -> DataFrame:
    """One row 'Minimum: a; Average: b; Maximum: c'; no row when there are no requests."""
    return traffic_summary(reqs).where(F.col("minimum").isNotNull()).select(
        F.format_string("Minimum: %d; Average: %d; Maximum: %d", "minimum", "average", "maximum").alias("text"))


def log_overview_report(reqs: DataFrame, threshold: int = FREQUENT_THRESHOLD, limit: int = REPORT_ROWS) -> DataFrame:
    """The loaded-log report as rows section, label, value.

    Sections: 'distinct_ips' (first ``limit`` addresses in code-point order, value null),
    'frequent_ips' (top ``limit`` addresses above ``threshold``, value the count), 'status'
    (``limit`` smallest codes with counts) and 'traffic' (minimum, average, maximum).
    The per-address counts are computed once and shared by the first two sections.
    """
    per_ip = requests_per_ip(reqs)
    distinct = (per_ip.select("ip").orderBy("ip").limit(limit)
                .select(F.lit("distinct_ips").alias("section"), F.col("ip").alias("label"),
                        F.lit(None).cast("bigint").alias("value")))
    frequent = (per_ip.where(F.col("requests") > F.lit(threshold))
                .orderBy(F.col("requests").desc(), F.col("ip")).limit(limit)
                .select(F.lit("frequent_ips").alias("section"), F.col("ip").alias("label"),
                        F.col("requests").alias("value")))
    status = (status_counts(reqs).orderBy("status").limit(limit)
              .select(F.lit("status").alias("section"), F.format_string("%03d", "status").alias("label"),
                      F.col("requests").alias("value")))
    traffic = traffic_stats(reqs).select(F.lit("traffic").alias("section"), "label", "value")
    return distinct.unionByName(frequent).unionByName(status).unionByName(traffic)


def frequent_ip_status_counts(reqs: DataFrame, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """ip, status, requests for the requests of frequent addresses.

    Requests are counted per (ip, status) first; an address then carries its few status counts along
    while its total is compared, so the log is read once and nothing is joined.
    """
    per_pair = reqs.groupBy("ip", "status").agg(F.count(F.lit(1)).alias("requests"))
    per_ip = per_pair.groupBy("ip").agg(F.sum("requests").alias("_total"), F.collect_list(F.struct("status", "requests")).alias("_codes"))
    return per_ip.where(F.col("_total") > F.lit(threshold)).select("ip", F.inline("_codes"))


def server_traffic_stats(reqs: DataFrame, files: DataFrame) -> DataFrame:
    """Per web server of the request's file: requests, minimum, average and maximum of content_size.

    Requests are first reduced per file, so the join with the file manifest runs over one row per
    file; files missing from the manifest fall under a null server.
    """
    per_file = reqs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("content_size").cast("decimal(38,0)")).alias("_sum"),
        F.min("content_size").alias("minimum"), F.max("content_size").alias("maximum"))
    with_server = per_file.join(files.select("file_name", "server"), "file_name", "left")
    return with_server.groupBy("server").agg(
        F.sum("requests").alias("requests"), F.min("minimum").alias("minimum"),
        F.sum("_sum").alias("_sum"), F.max("maximum").alias("maximum"),
    ).select(
        "server", F.col("requests").cast("bigint").alias("requests"), "minimum",
        F.expr("_sum div requests").alias("average"),
        "maximum",
    )


def report_aggregates(reqs: DataFrame) -> DataFrame:
    """One pass over the requests: counts per ip (_gid 1), counts per status (_gid 2) and the size
    minimum, sum and maximum over all requests (_gid 3), as grouping sets of one aggregation."""
    return reqs.groupingSets([["ip"], ["status"], []], "ip", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("content_size").alias("minimum"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("_sum"),
        F.max("content_size").alias("maximum"),
        F.grouping_id().alias("_gid"))


def overview_from_aggregates(agg: DataFrame, threshold: int = FREQUENT_THRESHOLD, limit: int = REPORT_ROWS) -> DataFrame:
    """``log_overview_report`` computed from ``report_aggregates`` (a table of #ips + #codes + 1 rows)."""
    per_ip = agg.where(F.col("_gid") == 1).select("ip", "requests")
    distinct = (per_ip.select("ip").orderBy("ip").limit(limit)
                .select(F.lit("distinct_ips").alias("section"), F.col("ip").alias("label"),
                        F.lit(None).cast("bigint").alias("value")))
    frequent = (per_ip.where(F.col("requests") > F.lit(threshold))
                .orderBy(F.col("requests").desc(), F.col("ip")).limit(limit)
                .select(F.lit("frequent_ips").alias("section"), F.col("ip").alias("label"),
                        F.col("requests").alias("value")))
    status = (agg.where(F.col("_gid") == 2).orderBy("status").limit(limit)
              .select(F.lit("status").alias("section"), F.format_string("%03d", "status").alias("label"),
                      F.col("requests").alias("value")))
    totals = agg.where(F.col("_gid") == 3).select(
        "minimum", F.when(F.col("requests") > 0, F.expr("_sum div requests")).alias("average"), "maximum")
    labels = agg.sparkSession.createDataFrame([("minimum", 0), ("average", 1), ("maximum", 2)], "label string, _o int")
    values = totals.unpivot([], ["minimum", "average", "maximum"], "label", "value")
    traffic = labels.join(F.broadcast(values), "label", "left").select(
        F.lit("traffic").alias("section"), "label", F.col("value").cast("bigint").alias("value"))
    return distinct.unionByName(frequent).unionByName(status).unionByName(traffic)


def endpoint_traffic(reqs: DataFrame) -> DataFrame:
    """path, requests, distinct_ips, bytes, place: traffic per endpoint without its query string.

    Requests are counted per path and address first, so a popular path is no hot group. ``place`` is 1
    plus the number of paths with more requests; it is ranked over the few different request counts.
    """
    path = F.substring_index("endpoint", "?", 1).alias("path")
    per_ip = reqs.groupBy(path, "ip").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("content_size").cast("decimal(38,0)")).alias("b"))
    paths = per_ip.groupBy("path").agg(
        F.sum("n").alias("requests"), F.count("ip").alias("distinct_ips"), F.sum("b").cast("decimal(38,0)").alias("bytes"))
    levels = paths.groupBy("requests").agg(F.count(F.lit(1)).alias("paths"))
    above = Window.orderBy(F.col("requests").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = levels.select("requests", (1 + F.coalesce(F.sum("paths").over(above), F.lit(0))).cast("bigint").alias("place"))
    return paths.join(places, "requests").select("path", "requests", "distinct_ips", "bytes", "place")


def hourly_status_classes(reqs: DataFrame, files: DataFrame) -> DataFrame:
    """hour, server, status_class, requests: requests per UTC hour, server and first digit of the status ('5xx')."""
    seconds = F.floor(F.unix_timestamp("ts") / 3600) * 3600
    status_class = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    per_file = reqs.groupBy("file_name", F.timestamp_seconds(seconds).alias("hour"), status_class.alias("status_class")).agg(F.count(F.lit(1)).alias("n"))
    servers = files.select("file_name", "server")
    return per_file.join(servers, "file_name", "left").groupBy("hour", "server", "status_class").agg(F.sum("n").alias("requests"))


def late_lines_by_file(reqs: DataFrame) -> DataFrame:
    """file_name, timed_lines, late_lines, max_step_back: lines stamped earlier than the timed line before them.

    Log files have a bounded size, so each is put in order by itself.
    """
    before = F.lag("ts").over(Window.partitionBy("file_name").orderBy("line_no"))
    back = F.unix_timestamp("before") - F.unix_timestamp("ts")
    return reqs.where("ts IS NOT NULL").select("file_name", "ts", before.alias("before")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("timed_lines"), F.count(F.when(back > 0, 1)).alias("late_lines"), F.max(F.when(back > 0, back)).alias("max_step_back"))
