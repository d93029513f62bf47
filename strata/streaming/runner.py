"""Running Structured Streaming queries as triggered jobs.

A triggered run processes everything available and stops
(``availableNow``); the next run resumes from the same checkpoint, so
nothing is lost or repeated.  The same queries can run continuously with a
processing-time trigger instead.  Per-batch writers name their output by
batch id, so a batch replayed after a failure overwrites its own output
instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources.files import path_exists


def run_stream(stream: DataFrame, checkpoint: str, sink: str | None = None, fmt: str = "parquet",
               foreach_batch: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", processing_time: str | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; with no processing time, run until caught up."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query_name or ''} failed: {query.exception()}")
    return query


def rows_in(spark: SparkSession, path: str) -> int:
    """Committed rows of a sink folder (0 when nothing was written yet)."""
    if not path_exists(spark, path):
        return 0
    return spark.read.parquet(path).count()


def batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch to ``folder/batch=<id>`` (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def latest_versions(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Final rows of an update-mode sink: per key, the row of the latest batch."""
    updates = spark.read.parquet(folder)
    cols = [c for c in updates.columns if c != "batch"]
    return (updates.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col("batch")).alias("__row"))
            .select("__row.*"))
