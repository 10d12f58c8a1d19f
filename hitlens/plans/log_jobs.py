"""Log ingestion and report jobs over the shipped tables.

Each job takes the session and the folder holding the tables and returns a lazy DataFrame; jobs
that must store results write them under a fresh folder in the shared checkpoint location and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions import grammar, text
from hitlens.operators import clients, ingest, journeys, reports, servers, sharing
from hitlens.session import Scratch, work_dir
from hitlens.sources import sinks, tables


def parsed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests of the readable log files, parsed on the fly (no write)."""
    return ingest.requests(tables.readable_log_lines(spark, base))


def ingest_access_logs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Parse the readable log files, store requests and quarantined lines, return the stored requests."""
    out_dir = out_dir or work_dir(spark, "ingest")
    sinks.write_ingested(spark, tables.readable_log_lines(spark, base), out_dir)
    return sinks.read_requests(spark, out_dir)


def load_log_text_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log text files in ``folder``, store requests and quarantined lines, return the stored requests.

    position is a line's place in its file, from 1. ``sinks.read_quarantine`` reads the rejected lines
    back, with the position as line_no.
    """
    out_dir = out_dir or work_dir(spark, "text-ingest")
    sinks.write_ingested(spark, tables.read_log_text(spark, folder), out_dir)
    return sinks.read_requests(spark, out_dir).select(
        "file_name", F.col("line_no").alias("position"), *[c for c in ingest.REQUEST_COLUMNS if c not in ("line_no", "file_name")])


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of readable log files that do not parse, with reason 'no_match' or 'bad_size'."""
    return ingest.rejected(tables.readable_log_lines(spark, base))


def ingest_quality_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per shipped file: read or not, lines, parsed, no_match, bad_size and null_ts counts."""
    return ingest.quality_by_file(tables.log_lines(spark, base), tables.is_log_file("file_name"))


def requests_per_ip(spark: SparkSession, base: str) -> DataFrame:
    return reports.requests_per_ip(parsed_requests(spark, base))


def frequent_ips(spark: SparkSession, base: str, threshold: int = reports.FREQUENT_THRESHOLD) -> DataFrame:
    return reports.frequent_ips(parsed_requests(spark, base), threshold)


def distinct_ip_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_ip_count(parsed_requests(spark, base))


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_counts(parsed_requests(spark, base))


def clean_requests(spark: SparkSession, base: str) -> DataFrame:
    return reports.clean_requests(parsed_requests(spark, base))


def cleaned_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.cleaned_count(parsed_requests(spark, base))


def traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.traffic_summary(parsed_requests(spark, base))


def positive_traffic_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.traffic_stats(parsed_requests(spark, base), positive_only=True)


def traffic_text(spark: SparkSession, base: str) -> DataFrame:
    return reports.traffic_text(parsed_requests(spark, base))


def log_overview_report(spark: SparkSession, base: str) -> DataFrame:
    """The loaded-log report. The lines are parsed once: one grouping-sets aggregation gives the
    per-address, per-status and total figures, kept as a small table from which the four sections
    are cut."""
    agg = Scratch(spark, "overview").keep(reports.report_aggregates(parsed_requests(spark, base)))
    return reports.overview_from_aggregates(agg)


def frequent_ip_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.frequent_ip_status_counts(parsed_requests(spark, base))


def server_traffic_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.server_traffic_stats(parsed_requests(spark, base), tables.table(spark, base, "log_files"))


def clock_keys(spark: SparkSession, base: str) -> DataFrame:
    """line_no, clock_key (minute of a twelve-hour UTC clock) for every request."""
    return parsed_requests(spark, base).select("line_no", grammar.clock_key(F.col("ts")).alias("clock_key"))


def render_log_lines(reqs: DataFrame) -> DataFrame:
    """line_no, line: each request rendered back as a Common Log Format line."""
    return reqs.select("line_no", text.log_line(*[F.col(c) for c in (
        "ip", "client_id", "user_id", "ts_raw", "method", "endpoint", "protocol", "status", "content_size")]).alias("line"))


def format_log_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Render requests as log lines, write them as a text folder in line_no order, return the lines."""
    out_dir = out_dir or work_dir(spark, "log-text")
    rendered = render_log_lines(parsed_requests(spark, base))
    sinks.write_text_lines(rendered, "line_no", "line", out_dir)
    return rendered


def approx_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    from hitlens.operators import sketches

    return sketches.approx_distinct_ips(parsed_requests(spark, base))


def approx_heavy_hitter_ips(spark: SparkSession, base: str, share: float = 0.005) -> DataFrame:
    from hitlens.operators import sketches

    return sketches.heavy_hitters(parsed_requests(spark, base), "ip", share)


def endpoint_traffic(spark: SparkSession, base: str) -> DataFrame:
    return reports.endpoint_traffic(parsed_requests(spark, base))


def hourly_status_classes(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_status_classes(parsed_requests(spark, base), tables.table(spark, base, "log_files"))


def late_lines_by_file(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_lines_by_file(parsed_requests(spark, base))


def client_visits(spark: SparkSession, base: str) -> DataFrame:
    return clients.client_visits(parsed_requests(spark, base))


def client_peak_rates(spark: SparkSession, base: str) -> DataFrame:
    return clients.client_peak_rates(parsed_requests(spark, base))


def client_behavior_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Kinds of client behaviour; the features are stored once, as fitting reads them many times."""
    return clients.client_behavior_clusters(Scratch(spark, "client-features").keep(clients.client_features(parsed_requests(spark, base))))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    return journeys.page_transitions(parsed_requests(spark, base))


def client_retention(spark: SparkSession, base: str) -> DataFrame:
    return journeys.client_retention(parsed_requests(spark, base))


def server_log_gaps(spark: SparkSession, base: str) -> DataFrame:
    return servers.server_log_gaps(parsed_requests(spark, base), tables.table(spark, base, "log_files"))


def cache_savings(spark: SparkSession, base: str) -> DataFrame:
    return servers.cache_savings(parsed_requests(spark, base))


def anonymized_log_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write all requests as log lines that name no client, in line_no order, and return the lines."""
    lines = sharing.anonymized_lines(parsed_requests(spark, base), Scratch(spark, "client-numbers"))
    sinks.write_text_lines(lines, "line_no", "line", out_dir or work_dir(spark, "shared-log"))
    return lines
