"""Traffic by place, with each request placed by the geolocation answer that held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.operators import geo


def answer_periods(responses: DataFrame) -> DataFrame:
    """ip, since, until, country_code, region_code: when each usable answer held.

    An answer holds until the next one for its address; the first one also holds before it came (since is
    null), and the last one has no end. Of answers that came at one time the greater response_id counts.
    """
    place = F.max_by(F.struct("country_code", "region_code"), "response_id").alias("place")
    answers = geo.decode_geo_responses(responses).groupBy("ip", "fetched_at").agg(place)
    in_turn = Window.partitionBy("ip").orderBy("fetched_at")
    since = F.when(F.lag("fetched_at").over(in_turn).isNotNull(), F.col("fetched_at"))
    return answers.select("ip", since.alias("since"), F.lead("fetched_at").over(in_turn).alias("until"), "place.country_code", "place.region_code")


def daily_region_traffic(reqs: DataFrame, responses: DataFrame) -> DataFrame:
    """day (UTC), country_code, region_code, requests, distinct_ips, bytes.

    Codes are null for addresses without a usable answer. Requests of one address and moment are summed
    up before they are placed.
    """
    moments = reqs.where("ts IS NOT NULL").groupBy("ip", "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"))
    periods = answer_periods(responses).withColumnRenamed("ip", "asked")
    held = (F.col("ip") == F.col("asked")) & (F.col("since").isNull() | (F.col("since") <= F.col("ts"))) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")).alias("day")
    per_ip = moments.join(periods, held, "left").groupBy(day, "country_code", "region_code", "ip").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return per_ip.groupBy("day", "country_code", "region_code").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("distinct_ips"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"))
