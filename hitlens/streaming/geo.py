"""Streaming maintenance of the geo cache from arriving service answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.sources import geo_store

RESPONSE_SCHEMA = "response_id bigint, ip string, fetched_at timestamp, http_status int, body string"


def geo_cache_stream(spark: SparkSession, landing_dir: str, cache_dir: str, checkpoint: str,
                     files_per_trigger: int = 1) -> None:
    """Merge each micro-batch of answers into the geo cache at ``cache_dir``, as the version of its batch id.

    The cache keeps, per address, the usable answer with the greatest (fetched_at, response_id), so
    late answers with older times never replace newer records, and failed or unparseable answers
    change nothing. Only the buckets of addresses in a batch are written again; a replayed batch changes nothing.
    """
    stream = (spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        geo_store.merge_into(spark, cache_dir, batch, batch_id)

    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_cache(spark: SparkSession, cache_dir: str) -> DataFrame | None:
    return geo_store.read_current(spark, cache_dir)
