"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a long, b long); the component is its smallest node.

    Each round moves every node to its smallest neighbour and keeps the edges
    between what is left, so the graph shrinks until no edge remains.
    """
    parents, left = [], stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent")),
                        "parents")
        parents.append(parent)
        ends = left
        for end in ("a", "b"):
            ends = (ends.join(parent.withColumnRenamed("node", end), end).drop(end)
                    .withColumnRenamed("parent", end))
        left = stored(ends.where("a <> b").select("a", "b").distinct(), "edges")
    if not parents:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = parents[0].withColumnRenamed("parent", "component")
    for parent in parents[1:]:
        step = parent.select(F.col("node").alias("component"), F.col("parent"))
        found = (found.join(step, "component", "left")
                 .select("node", F.coalesce("parent", "component").alias("component")))
    return found
