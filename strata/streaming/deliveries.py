"""Streams that arrive as deliveries, with a result per delivery.

A micro-batch holds one or more whole deliveries, so many small ones cost no
more than a few large ones.  They are judged in the order of their labels, as
if they had come one at a time.  Every result is stored under its batch id, so
deliveries that are read again after a failure replace what they had left
behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import DROP, FAIL, Rule, check_fail_rules, keep_passing, passes
from strata.sources.files import path_exists
from strata.streaming.runner import run_stream


def _place(label: Column) -> Column:
    """A delivery's label as a value that is never NULL itself and sorts a NULL label first."""
    return F.struct(label.alias("delivery"))


def deliver_checked(stream: DataFrame, rules: list[Rule], delivery: Column, run_number: int, root: str) -> None:
    """Write deliveries to ``root``/data until one breaks a fail rule, which raises before any of its rows is written.

    The checkpoint stays before the micro-batch of the failed delivery.  The
    next run, with a higher number, starts with that delivery and may bring
    other rules.  ``root``/report has a row per delivery: the run that completed
    it, and the rows received and written.
    """
    kept = reduce(lambda a, b: a & b, [passes(r) for r in rules if r.action == DROP], F.lit(True))
    broken = reduce(lambda a, b: a | b, [~passes(r) for r in rules if r.action == FAIL], F.lit(False))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        place, reports = _place(delivery), f"{root}/report/batch={batch_id}"
        if path_exists(batch.sparkSession, reports):  # a run stopped within this micro-batch
            earlier = batch.sparkSession.read.parquet(reports).where(F.col("run") < run_number)
            done = earlier.agg(F.max(_place(F.col("delivery")))).first()[0]
            if done:
                batch = batch.where(place > _place(F.lit(done["delivery"])))
        report = (batch.groupBy(delivery.alias("delivery"))
                  .agg(F.lit(run_number).alias("run_number"), F.count(F.lit(1)).alias("rows_received"),
                       F.count_if(kept).alias("rows_written"), F.count_if(broken).alias("broken"))).persist()
        try:
            failed = report.where("broken > 0").agg(F.min(_place(F.col("delivery")))).first()[0]
            complete, passed = batch, report.drop("broken")
            if failed:
                stop = _place(F.lit(failed["delivery"]))
                complete, passed = batch.where(place < stop), passed.where(_place(F.col("delivery")) < stop)
            if not passed.isEmpty():
                keep_passing(complete, rules).write.mode("overwrite").parquet(f"{root}/data/batch={batch_id}/run={run_number}")
                passed.write.mode("overwrite").parquet(f"{reports}/run={run_number}")
            if failed:
                check_fail_rules(batch.where(place == stop), rules)
        finally:
            report.unpersist()

    run_stream(stream, f"{root}/_checkpoint", foreach_batch=deliver)


def count_late_rows(stream: DataFrame, event_time: str, delay: str, root: str, delivery: Column | None = None) -> DataFrame:
    """(event_date, rows_received, rows_dropped): what a watermark of ``delay`` drops, exactly.

    While a delivery is read, the watermark is the greatest event time of all
    earlier deliveries minus ``delay``; rows before it are dropped, rows equal
    to it are kept.  The greatest event time of each delivery is stored, so the
    watermark carries over from run to run.  Without a ``delivery`` label each
    micro-batch is one delivery.
    """
    spark = stream.sparkSession
    place = _place(F.lit(0) if delivery is None else delivery)

    def count(batch: DataFrame, batch_id: int) -> None:
        marks = f"{root}/marks"
        rows = batch.where(F.col(event_time).isNotNull()).select(place.alias("place"), event_time)
        (rows.groupBy("place").agg(F.max(event_time).alias("latest"))
         .write.mode("overwrite").parquet(f"{marks}/batch={batch_id}"))
        stored = spark.read.parquet(marks)
        before = stored.where(F.col("batch") < batch_id).agg(F.max("latest").alias("before"))
        # one row per delivery of the micro-batch
        earlier = F.max("latest").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
        watermarks = (stored.where(F.col("batch") == batch_id).withColumn("earlier", earlier).crossJoin(before)
                      .select("place", (F.greatest("earlier", "before") - F.expr(f"INTERVAL {delay}")).alias("watermark")))
        (rows.join(F.broadcast(watermarks), "place").groupBy(F.to_date(event_time).alias("event_date"))
         .agg(F.count(F.lit(1)).alias("rows_received"),
              F.count_if(F.col(event_time) < F.col("watermark")).alias("rows_dropped"))
         .write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}"))

    run_stream(stream, f"{root}/_checkpoint", foreach_batch=count)
    return (spark.read.parquet(f"{root}/counts").groupBy("event_date")
            .agg(F.sum("rows_received").alias("rows_received"), F.sum("rows_dropped").alias("rows_dropped")))
