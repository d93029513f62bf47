"""Keyed tables that a stream keeps current by rewriting only the keys a micro-batch touches.

Each micro-batch stores all rows of its keys under its batch id, and a key's
rows are those of the last batch that touched it.  A batch that is replayed
after a failure overwrites its own output and reads only earlier batches, so it
gives the same table again.  Every ``fold_every`` batches one takes over the
rows of all keys, so readers never need older batches than that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import scd2_history
from strata.sources.files import path_exists
from strata.streaming.runner import run_stream


class KeyedTable:
    """The table under ``root``: rows of ``schema`` with one or more rows per value of ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, fold_every: int = 50):
        self.spark, self.root, self.key, self.schema, self.fold_every = spark, root, key, schema, fold_every

    def _latest(self, before: int | None) -> tuple[DataFrame, DataFrame] | None:
        """Stored rows since the last fold, and the last batch of every key; None if nothing is stored."""
        if not path_exists(self.spark, f"{self.root}/keys"):
            return None
        keys = self.spark.read.parquet(f"{self.root}/keys")
        keys = keys if before is None else keys.where(F.col("batch") < before)
        last = keys.agg(F.max("batch")).first()[0]
        if last is None:
            return None
        since = F.col("batch") >= last - last % self.fold_every
        rows = self.spark.read.parquet(f"{self.root}/rows").where(since)
        return rows, keys.where(since).groupBy(F.col(self.key).alias("__key")).agg(F.max("batch").alias("__batch"))

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood before a batch."""
        found = self._latest(before)
        if found is None:
            return self.spark.createDataFrame([], self.schema)
        rows, latest = found
        same = F.col(self.key).eqNullSafe(F.col("__key")) & (F.col("batch") == F.col("__batch"))
        return rows.join(latest, same, "left_semi").drop("batch")

    def write(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows of ``keys`` by ``rows``; returns the rows stored for them."""
        path = f"{self.root}/rows/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        touched = self.spark.read.schema(rows.schema).parquet(path)  # lists its files now, before others join them
        if batch_id and batch_id % self.fold_every == 0 and (found := self._latest(batch_id)):
            same = F.col(self.key).eqNullSafe(F.col("__touched"))
            named = keys.select(F.col(self.key).alias("__touched"))
            others = self.read(batch_id).join(named, same, "left_anti")
            others.select(*rows.columns).write.mode("append").parquet(path)
            keys = keys.union(found[1].select("__key")).distinct()
        # readers go by the keys: until these are written, the batch does not count
        keys.write.mode("overwrite").parquet(f"{self.root}/keys/batch={batch_id}")
        return touched


def stream_history(stream: DataFrame, root: str, key: str, sequence: str, tiebreak: str, tracked: list[str],
                   is_delete: Column) -> tuple[DataFrame, DataFrame]:
    """Apply a change stream to a type-2 history and a current-state table; returns both as they stand.

    New changes are added to a retained log, and the versions of the keys they
    name are worked out again from it, so a change that comes late ends up
    where it belongs.  The next call goes on from the checkpoint under ``root``.
    """
    spark = stream.sparkSession
    types = dict(stream.dtypes)
    values = ", ".join(f"{c} {types[c]}" for c in (key, *tracked))
    history = KeyedTable(spark, f"{root}/history", key, f"{values}, __START_AT timestamp, __END_AT timestamp")
    current = KeyedTable(spark, f"{root}/current", key, values)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")
        log = spark.read.parquet(f"{root}/log").where(F.col("batch") <= batch_id)
        keys = log.where(F.col("batch") == batch_id).select(key).distinct()
        named = keys.select(F.col(key).alias("__touched"))
        changes = log.drop("batch").join(named, F.col(key).eqNullSafe(F.col("__touched")), "left_semi")
        versions = scd2_history(changes, key, sequence, tiebreak, tracked, [], is_delete)
        stored = history.write(batch_id, keys, versions)
        current.write(batch_id, keys, stored.where("__END_AT IS NULL").select(key, *tracked))

    run_stream(stream, f"{root}/_checkpoint", foreach_batch=apply)
    return history.read(), current.read()
