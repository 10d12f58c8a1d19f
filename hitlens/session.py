"""Session helpers: a tuned local session for tests and tools, and checkpoint-folder discovery."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "hitlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for.

    On a cluster the caller's own session is used instead; nothing here is required.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` (set by the cluster). Only a local-mode
    session without that setting gets a fresh folder of its own, so tests run anywhere;
    on a cluster an unset folder is an error, since machine-local folders do not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="hitlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Within this context a task that writes up to ``count`` partition folders keeps a file open for each.

    Otherwise it sorts its rows by folder first, which takes memory for all of them. Spark already does so
    once as many files are open as its setting names, so that names one more.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(count + 1))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for intermediate tables of one run."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate Parquet tables of one job, under a fresh folder in the shared checkpoint folder.

    ``keep`` writes a DataFrame and reads it back, which cuts both the lineage and the logical
    plan (the read-back table is a plain file relation, so later plans stay small and adaptive
    execution re-plans them cheaply). Keeping a new table under a name used before removes that
    older table, which is only ever one this object wrote itself. ``close`` removes the others, but
    for those that a result still reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._count = 0
        self._named: dict[str, str] = {}
        self._written: set[str] = set()

    def keep(self, df, name: str | None = None):
        path = f"{self.root}/{self._count:05d}"
        self._count += 1
        df.write.parquet(path)
        self._written.add(path)
        if name is not None:
            old = self._named.get(name)
            self._named[name] = path
            if old:
                self._remove(old)
        return self.spark.read.parquet(path)

    def close(self, *results) -> None:
        """Remove this job's tables, except those that the given DataFrames read."""
        used = {f.rsplit("/", 1)[0].split(":")[-1].lstrip("/") for df in results for f in df.inputFiles()}
        for path in sorted(self._written):
            if path.split(":")[-1].lstrip("/") not in used:
                self._remove(path)

    def _remove(self, path: str) -> None:
        self._written.discard(path)
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
