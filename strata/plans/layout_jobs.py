"""Layout rewrites of the transaction table and the file statistics that show their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_event_time
from strata.operators import layout
from strata.session import ensure_utc, new_work_dir
from strata.sources.tables import read_table

MIN_FILES = 8
#: A task sorts all rows of its file, which take several times their stored size in memory.
SORTED_FILE_BYTES = 32 * 1024 * 1024
#: Rows that repeat each other take little room in a file, but not in memory.
SORTED_FILE_ROWS = 1_000_000


def rewrite_files(df: DataFrame) -> int:
    """Files for a sorted rewrite: by stored size and by rows, and at least ``MIN_FILES``."""
    return max(layout.files_for(layout.stored_bytes(df), SORTED_FILE_BYTES),
               layout.files_for(df.count(), SORTED_FILE_ROWS), MIN_FILES)


def cluster_report(clustered: DataFrame, key: str) -> DataFrame:
    """One row per file of a range-clustered table, ranked by its smallest key."""
    per_file = layout.file_ranges(clustered, [key])
    w = Window.orderBy(F.col(f"min_{key}").asc_nulls_first(), F.col(f"max_{key}").asc_nulls_first())
    # one row per file: the window orders a file listing, not table rows
    return per_file.select(F.row_number().over(w).cast("int").alias("file_rank"),
                           F.col(f"min_{key}").alias(f"min_{key}"),
                           F.col(f"max_{key}").alias(f"max_{key}"), "row_count")


def cluster_layout_job(spark: SparkSession, base: str) -> DataFrame:
    txns = read_table(spark, base, "transactions")
    target = f"{new_work_dir(spark, 'cluster')}/transactions"
    clustered = layout.cluster_by_range(txns, ["account_id"], target, rewrite_files(txns))
    return cluster_report(clustered, "account_id")


def zorder_layout_job(spark: SparkSession, base: str) -> DataFrame:
    """Z-order by account and event time; per file, its key and time ranges."""
    ensure_utc(spark)
    txns = read_table(spark, base, "transactions").withColumn(
        "event_time", parse_event_time("transaction_date"))
    target = f"{new_work_dir(spark, 'zorder')}/transactions"
    ordered = layout.zorder(txns, ["account_id", "event_time"], target, rewrite_files(txns))
    per_file = layout.file_ranges(ordered, ["account_id", "event_time"])
    w = Window.orderBy("min_account_id", "min_event_time", "file_path")
    return per_file.select(F.row_number().over(w).cast("int").alias("file_rank"), "row_count",
                           "min_account_id", "max_account_id", "min_event_time", "max_event_time")
