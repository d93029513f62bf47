"""Stateful streaming operators: deduplication, windowed and running aggregates, rule metrics.

Aggregates run in ``update`` mode: each micro-batch emits the groups it
changed, written under its batch id, and the final table keeps each group's
latest version.  Windows are event-time windows bounded by a watermark, so
state for closed windows is dropped and rows later than the watermark are
dropped too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import Rule, check_fail_rules, keep_passing, passes
from strata.sources.files import path_exists
from strata.streaming.runner import batch_writer, latest_versions, run_stream


def windowed_aggregate(stream: DataFrame, event_time: str, window: str, delay: str,
                       groups: list[str], aggs: list[Column], sink: str,
                       checkpoint: str) -> DataFrame:
    """Event-time window aggregate with a watermark; returns the final windows.

    Rows arriving more than ``delay`` behind the latest event time seen are
    dropped by the watermark.
    """
    grouped = (stream.withWatermark(event_time, delay)
               .groupBy(F.window(event_time, window).alias("__w"), *groups).agg(*aggs))
    out = grouped.select(F.col("__w.start").alias("window_start"),
                         F.col("__w.end").alias("window_end"),
                         *[c for c in grouped.columns if c != "__w"])
    run_stream(out, checkpoint, foreach_batch=batch_writer(sink), output_mode="update")
    return latest_versions(stream.sparkSession, sink, ["window_start", *groups])


def running_aggregate(stream: DataFrame, groups: list[str], aggs: list[Column], sink: str,
                      checkpoint: str) -> DataFrame:
    """Totals per group kept up to date as rows stream in; returns the latest totals."""
    out = stream.groupBy(*groups).agg(*aggs)
    run_stream(out, checkpoint, foreach_batch=batch_writer(sink), output_mode="update")
    return latest_versions(stream.sparkSession, sink, groups)


def first_arrivals(batch: DataFrame, batch_id: int, key: str, arrival: str, delay: str, sink: str,
                   state: str) -> DataFrame:
    """Store and return the rows of a micro-batch whose key no earlier batch had, each key's earliest arrival.

    Rows with a NULL key pass through.  The seen-key state is stored per batch
    id and only its part within ``delay`` of the batch's arrivals is consulted,
    so state stays bounded; a replayed batch ignores its own earlier output.
    """
    spark, cols = batch.sparkSession, batch.columns
    first = (batch.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min_by(F.struct(*cols), F.col(arrival)).alias("__row")).select("__row.*"))
    lo = batch.agg(F.min(arrival).alias("lo")).first()["lo"]
    if path_exists(spark, state) and lo is not None:
        # the seen-key state is partitioned by month of arrival, so only
        # months reaching into the watermark delay are read
        horizon = spark.range(1).select((F.lit(lo) - F.expr(f"INTERVAL {delay}")).alias("h")).first()["h"]
        seen = (spark.read.parquet(state)
                .filter((F.col("batch") < batch_id)
                        & (F.col("seen_month") >= F.lit(horizon.strftime("%Y-%m")))
                        & (F.col("seen_at") >= F.lit(horizon)))
                .select(F.col(key).alias("__seen")))
        first = first.join(seen, F.col(key) == F.col("__seen"), "left_anti")
    path = f"{sink}/batch={batch_id}"
    first.unionByName(batch.filter(F.col(key).isNull()).select(*cols)).write.mode("overwrite").parquet(path)
    fresh = spark.read.schema(batch.schema).parquet(path)
    (fresh.filter(F.col(key).isNotNull())
     .select(key, F.col(arrival).alias("seen_at"), F.date_format(arrival, "yyyy-MM").alias("seen_month"))
     .write.mode("overwrite").partitionBy("seen_month").parquet(f"{state}/batch={batch_id}"))
    return fresh


def first_arrival_dedup(stream: DataFrame, key: str, arrival: str, delay: str, sink: str,
                        state: str, checkpoint: str) -> DataFrame:
    """Keep the first arrival of each key; rows with a NULL key pass through."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first_arrivals(batch, batch_id, key, arrival, delay, sink, state)
        batch.unpersist()

    run_stream(stream, checkpoint, foreach_batch=process)
    return stream.sparkSession.read.parquet(sink).drop("batch")


def checked_stream(stream: DataFrame, rules: list[Rule], sink: str, metrics: str,
                   checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Apply quality rules to a stream; return kept rows and per-rule counts.

    Counts cover every input row, each rule judged on its own; they are
    written per batch id next to the kept rows.  A row that violates a fail
    rule stops the stream before anything of its micro-batch is written.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            check_fail_rules(batch, rules)
            batch.agg(*[F.count_if(~passes(r)).alias(r.name) for r in rules]) \
                .write.mode("overwrite").parquet(f"{metrics}/batch={batch_id}")
            keep_passing(batch, rules).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        finally:
            batch.unpersist()

    run_stream(stream, checkpoint, foreach_batch=process)
    if not path_exists(spark, sink):
        empty_rows = spark.createDataFrame([], stream.schema)
        return empty_rows, _rule_report(spark, None, rules)
    return spark.read.parquet(sink).drop("batch"), _rule_report(spark, metrics, rules)


def _rule_report(spark: SparkSession, metrics: str | None, rules: list[Rule]) -> DataFrame:
    if metrics is None:
        sums = spark.range(1).select(*[F.lit(0).alias(r.name) for r in rules])
    else:
        sums = spark.read.parquet(metrics).agg(*[F.coalesce(F.sum(r.name), F.lit(0)).alias(r.name)
                                                 for r in rules])
    pieces = ", ".join(f"'{r.name}', '{r.action}', `{r.name}`" for r in rules)
    return sums.select(F.expr(f"stack({len(rules)}, {pieces}) AS (rule_name, action, violations)")) \
        .select("rule_name", "action", F.col("violations").cast("bigint"))


def skip_change_batches(stream: DataFrame, batch_col: str, is_change: Column, sink: str,
                        report: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Pass delivery batches that only insert; skip whole batches holding a change.

    A delivery batch must arrive whole within one micro-batch (one file per
    delivery batch does that).
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stats = batch.groupBy(batch_col).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.bool_or(F.coalesce(is_change, F.lit(False))).alias("skipped"))
        stats = stats.withColumn("rows_passed", F.when(F.col("skipped"), F.lit(0))
                                 .otherwise(F.col("row_count")))
        stats.write.mode("overwrite").parquet(f"{report}/batch={batch_id}")
        passing = spark.read.parquet(f"{report}/batch={batch_id}").filter(~F.col("skipped")) \
            .select(F.col(batch_col).alias("__b"))
        batch.join(F.broadcast(passing), F.col(batch_col) == F.col("__b"), "left_semi") \
            .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        batch.unpersist()

    run_stream(stream, checkpoint, foreach_batch=process)
    return spark.read.parquet(sink).drop("batch"), spark.read.parquet(report).drop("batch")
