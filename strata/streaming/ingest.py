"""Streaming file ingest: each newly landed file is appended exactly once.

The file source records the files it has seen in the checkpoint and the
file sink commits each micro-batch atomically through its metadata log, so
a restarted run neither loses nor repeats a file.  Files need a schema up
front; the bronze stamp ``processDate`` is the micro-batch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.files import stream_format
from strata.streaming.runner import rows_in, run_stream


def stamped(stream: DataFrame) -> DataFrame:
    """Stamp rows with the time of the micro-batch that appends them."""
    return stream.withColumn("processDate", F.current_timestamp())


def ingest_files(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                 checkpoint: str, fmt: str = "csv", max_files_per_trigger: int | None = None,
                 stamp: bool = True) -> int:
    """Append files not seen before from ``landing`` to ``target``; return rows added."""
    before = rows_in(spark, target)
    stream = stream_format(spark, fmt, landing, schema, max_files_per_trigger)
    if stamp:
        stream = stamped(stream)
    run_stream(stream, checkpoint, sink=target)
    return rows_in(spark, target) - before
