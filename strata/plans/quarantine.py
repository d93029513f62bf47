"""Transactions that cannot be booked are held back with their reasons until they can.

One ledger holds both tables: every run writes the rows it judged, split into
booked and held ones, in a single job.  The booked table is what all runs
booked, the quarantine what the last run held, so the two are always in step
and a run that is repeated after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join

REASONS = ("missing_transaction_id", "missing_account_id", "unknown_account", "bad_date")
BOOKED, HELD = "booked", "held"


def with_reasons(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned transactions with the ``reasons`` against booking them; each is judged on its own."""
    known = accounts.where("account_id IS NOT NULL").select(F.col("account_id").alias("__known")).distinct()
    judged = lookup_join(transactions, known, "account_id", "__known")
    holds = (F.col("transaction_id").isNull(), F.col("account_id").isNull(),
             F.col("account_id").isNotNull() & F.col("__known").isNull(), F.col("transaction_date").isNull())
    reasons = F.array_compact(F.array(*[F.when(hold, F.lit(name)) for name, hold in zip(REASONS, holds)]))
    return judged.withColumn("reasons", reasons).drop("__known")


class Ledger:
    """The booked table and the quarantine under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def booked(self) -> DataFrame:
        """Every booked row, with the run that booked it and the reasons for which it had been held."""
        return self._rows().where(F.col("status") == BOOKED).drop("status", "reasons")

    def held(self, run: int | None = None) -> DataFrame:
        """The quarantine after the last run, or after an earlier one."""
        run = self._rows().agg(F.max("run")).first()[0] if run is None else run
        return self._rows().where((F.col("status") == HELD) & (F.col("run") == run)).drop("status", "run", "held_for")

    def judge(self, transactions: DataFrame, accounts: DataFrame, run: int) -> None:
        """Book or hold new transactions, as run number ``run``, together with what the run before held."""
        new = transactions.withColumn("held_for", F.array().cast("array<string>"))
        if run > 1:
            new = new.unionByName(self.held(run - 1).withColumnRenamed("reasons", "held_for"))
        status = F.when(F.size("reasons") == 0, BOOKED).otherwise(HELD)
        (with_reasons(new, accounts).withColumn("status", status)
         .write.mode("overwrite").partitionBy("status").parquet(f"{self.root}/run={run}"))


def release_report(ledger: Ledger, first: int, last: int) -> DataFrame:
    """Per reason: rows held after run ``first`` and after ``last``, and those booked in between."""
    def counted(rows: DataFrame, reasons: str, name: str) -> DataFrame:
        return rows.select(F.explode(reasons).alias("reason"), F.lit(name).alias("part"))

    released = ledger.booked().where((F.col("run") > first) & (F.col("run") <= last))
    parts = (counted(ledger.held(first), "reasons", "held_first").union(counted(ledger.held(last), "reasons", "held_last"))
             .union(counted(released, "held_for", "released")))
    every = ledger.spark.createDataFrame([(reason,) for reason in REASONS], "reason string")
    counts = parts.groupBy("reason").pivot("part", ["held_first", "held_last", "released"]).count()
    return every.join(counts, "reason", "left").fillna(0).select("reason", "held_first", "held_last", "released")
