"""Connected components of large link tables, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.session import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """For ``links`` (a, b) one row per linked node: node, root (the least node that it is connected with).

    Each step gives a node the least root among its neighbours and then its root's root, so the number
    of steps grows with the logarithm of the longest chain. Steps are written tables: a lost executor
    costs one step, and no links reach the driver. An empty table gives an empty one.
    """
    both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b"), f"{name}-links")
    roots = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), name)
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        stepped = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = scratch.keep(stepped.join(above, "root", "left").select("node", F.coalesce(F.least("root", "above"), "root").alias("root"), "old"), name)
        if not new.where("root <> old").limit(1).count():
            return new.select("node", "root")
        roots = new.select("node", "root")
