"""Ordering operators: top-k, dense positions over a whole table, ranks per group.

``global_position`` numbers every row of a large result 1..n in a total
order without pulling the rows into one task (which a window with no
partition would do): the rows are range-partitioned and sorted, each
partition counts its rows, a tiny prefix sum over those counts gives each
partition its offset, and the offset is joined back by broadcast.  The sorted
rows are checkpointed first so that the counts and the rows they number come
from one and the same evaluation, even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so only ``k`` rows travel.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based place in ``order`` (a total order)."""
    spark = df.sparkSession
    from strata.session import shared_root
    shared_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row_id").alias("__first_id"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__part", "__offset", "__first_id")), "__part")
    out = out.withColumn(position, F.col("__offset") + F.col("__row_id") - F.col("__first_id") + 1)
    return out.drop("__part", "__row_id", "__offset", "__first_id")


def rank_within(df: DataFrame, partition: list[str], order: list[Column],
                rank: str = "rank", row_num: str = "row_num") -> DataFrame:
    """Tied rank and gap-free row number within each group.

    Intended for already aggregated rows, where a group is bounded by the
    number of distinct members (merchants of a region-month, for example).
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumns({rank: F.rank().over(w), row_num: F.row_number().over(w)})
