"""Bursts of events per key on a stream: longest runs in which each event follows soon after the one before.

Two events in one cell of time as wide as the allowed gap always belong
together, so a stream is first summed up per key and cell, on the map side.
Cells only add up, whatever the order and the cut of the stream; the runs of
the keys that a micro-batch touched are then merged from their cells.  A late
event that closes a gap joins the runs on both sides of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import MONEY
from strata.streaming.keyed import KeyedTable
from strata.streaming.runner import run_stream
from strata.streaming.stateful import first_arrivals

GAP_SECONDS = 3600
LEAST_DEBITS = 3
BURSTS = ("account_id bigint, burst_start timestamp, burst_end timestamp, debit_count bigint, "
          f"debit_total {MONEY}")


def debit_cells(debits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(account_id, cell, first_at, last_at, debits, total) from (account_id, event_time, amount)."""
    cell = F.floor(F.unix_timestamp("event_time") / gap_seconds).alias("cell")
    return debits.groupBy("account_id", cell).agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"),
        F.count(F.lit(1)).alias("debits"), F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("total"))


def merge_cells(cells: DataFrame, gap_seconds: int = GAP_SECONDS, least: int = LEAST_DEBITS) -> DataFrame:
    """Bursts of at least ``least`` debits; an account has at most one row per cell of time in the window."""
    whole = cells.groupBy("account_id", "cell").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("debits").alias("debits"), F.sum("total").alias("total"))
    in_time = Window.partitionBy("account_id").orderBy("cell")
    pause = F.unix_timestamp("first_at") - F.unix_timestamp(F.lag("last_at").over(in_time))
    runs = (whole.withColumn("opens", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(in_time)))
    return (runs.groupBy("account_id", "run")
            .agg(F.min("first_at").alias("burst_start"), F.max("last_at").alias("burst_end"),
                 F.sum("debits").alias("debit_count"), F.abs(F.sum("total")).cast(MONEY).alias("debit_total"))
            .where(F.col("debit_count") >= least).drop("run"))


def burst_table(spark, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/bursts", "account_id", BURSTS)


def watch_bursts(stream: DataFrame, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the bursts of debits under ``root`` current while transactions arrive; read them from ``burst_table``.

    ``stream`` has the feed's columns and a parsed ``event_time``.  Repeated
    deliveries and corrections of a transaction do not count.  With a
    ``processing_time`` the query runs until it is stopped, otherwise until it
    has caught up; either way the next one goes on from the checkpoint.
    """
    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = first_arrivals(batch, batch_id, "transaction_id", "received_at", "40 days", f"{root}/first", f"{root}/seen")
        debits = fresh.where("amount < 0 AND event_time IS NOT NULL AND account_id IS NOT NULL")
        debit_cells(debits).write.mode("overwrite").parquet(f"{root}/cells/batch={batch_id}")
        cells = spark.read.parquet(f"{root}/cells").where(F.col("batch") <= batch_id)
        accounts = cells.where(F.col("batch") == batch_id).select("account_id").distinct()
        burst_table(spark, root).write(batch_id, accounts, merge_cells(cells.join(accounts, "account_id", "left_semi")))

    needed = stream.select("transaction_id", "account_id", "amount", "event_time", "received_at")
    return run_stream(needed, f"{root}/_checkpoint", foreach_batch=watch, processing_time=processing_time)
