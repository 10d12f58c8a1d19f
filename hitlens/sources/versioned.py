"""Tables of immutable Parquet folders with commit markers, for merges and exactly-once appends.

A *versioned* table keeps every merge result as ``version=NNNNNN``; readers take the newest one
holding Spark's ``_SUCCESS`` marker, so an interrupted write is never read and rewriting the same
version is idempotent. An *append log* keeps one folder per batch (``batch=NNNNNN``); readers take
every committed batch, so replaying a batch after a failure overwrites it instead of duplicating it.
A *change log* is an append log of the rows that each batch changed, of which the latest row of each key
counts; now and then all of them are stored together as ``whole=NNNNNN``, where readers then start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches of a change log from one stored whole to the next.
WHOLE_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True if Spark finished writing ``folder``."""
    fs, path = _fs(spark, folder)
    return fs.exists(path.suffix("/_SUCCESS"))


def committed(spark: SparkSession, table_dir: str, prefix: str = "version") -> list[int]:
    """Numbers of the committed folders ``prefix=N`` under ``table_dir``, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def folder(table_dir: str, number: int, prefix: str = "version") -> str:
    return f"{table_dir.rstrip('/')}/{prefix}={number:06d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed(spark, table_dir)
    return spark.read.parquet(folder(table_dir, versions[-1])) if versions else None


def commit(df: DataFrame, table_dir: str, number: int, prefix: str = "version", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder(table_dir, number, prefix))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """Union of every committed ``batch=N`` folder of an append log."""
    numbers = committed(spark, table_dir, "batch")
    if not numbers:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", table_dir).parquet(*[folder(table_dir, n, "batch") for n in numbers])


def append_changes(changes: DataFrame, table_dir: str, number: int, key: list[str], whole_every: int = WHOLE_EVERY) -> None:
    """Commit the rows that batch ``number`` changed, one per key; writing a batch again changes nothing."""
    spark = changes.sparkSession
    commit(changes, table_dir, number, "batch")
    if (number + 1) % whole_every == 0 and number not in committed(spark, table_dir, "whole"):
        commit(read_changes(spark, table_dir, key), table_dir, number, "whole")


def read_changes(spark: SparkSession, table_dir: str, key: list[str]) -> DataFrame | None:
    """The latest row of each key in a change log; None before its first batch."""
    wholes = committed(spark, table_dir, "whole")[-1:]
    parts = [(n, "whole") for n in wholes] + [(n, "batch") for n in committed(spark, table_dir, "batch") if [n] > wholes]
    if not parts:
        return None
    rows = None
    for kind in ("whole", "batch"):
        if paths := [folder(table_dir, n, kind) for n, k in parts if k == kind]:
            part = spark.read.option("basePath", table_dir).parquet(*paths).withColumnRenamed(kind, "_number")
            rows = part if rows is None else rows.unionByName(part)
    values = F.struct(*[c for c in rows.columns if c not in (*key, "_number")])
    latest = rows.groupBy(*key).agg(F.max_by(values, "_number").alias("_row"))
    return latest.where("_row IS NOT NULL").select(*key, "_row.*")
