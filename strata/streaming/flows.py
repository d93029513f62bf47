"""Several flows feeding one table, each with its own progress.

Two streams must never share one file-sink folder: they would overwrite each
other's commit log and silently lose rows.  Each flow therefore writes its
own ``flow=<name>`` folder with its own checkpoint, and the table is the
union of the flow folders on read.  A one-time backfill is a batch write to
its own flow folder followed by a completion marker, and is skipped once the
marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import path_exists
from strata.streaming.runner import rows_in, run_stream

COMPLETE_MARKER = "_flow_complete"


def flow_folder(table_root: str, flow: str) -> str:
    return f"{table_root}/flow={flow}"


def append_flow(stream: DataFrame, table_root: str, flow: str, checkpoint_root: str) -> int:
    """Run one flow until caught up; return the rows it added this run."""
    spark = stream.sparkSession
    target = flow_folder(table_root, flow)
    before = rows_in(spark, target)
    run_stream(stream, f"{checkpoint_root}/{flow}", sink=target, query_name=None)
    return rows_in(spark, target) - before


def backfill_once(batch: DataFrame, table_root: str, flow: str) -> bool:
    """Write a historical load to its flow folder exactly once; False when already done."""
    spark = batch.sparkSession
    target = flow_folder(table_root, flow)
    marker = f"{table_root}/{COMPLETE_MARKER}={flow}"
    if path_exists(spark, marker):
        return False
    batch.write.mode("overwrite").parquet(target)
    spark.range(1).select(F.current_timestamp().alias("completed_at")).write.mode("overwrite") \
        .parquet(marker)
    return True


def read_flows(spark: SparkSession, table_root: str, flows: list[str]) -> DataFrame:
    """The table: the union of its flow folders, tagged with the flow name."""
    frames = [spark.read.parquet(flow_folder(table_root, f)).withColumn("flow_name", F.lit(f))
              for f in flows if path_exists(spark, flow_folder(table_root, f))]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
