"""Table layout rewrites: compaction, range clustering and Z-order, plus per-file statistics.

Each rewrite reads a table and writes the same rows to a new location; only
the placement of rows into files changes.  Parquet keeps min/max statistics
per file and row group, so a layout that keeps similar keys together lets
readers skip files on filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.catalog import TableStore

TARGET_FILE_BYTES = 128 * 1024 * 1024


def stored_bytes(df: DataFrame) -> int:
    """Total size of the files behind a stored table (one small aggregate job)."""
    files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
    row = files.groupBy("f").agg(F.max("s").alias("s")).agg(F.sum("s").alias("b")).first()
    return int(row["b"] or 0)


def files_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """Tasks to deal ``df`` to, so that each gets about ``rows_per_task`` rows at most and no core stays idle."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def compact_table(store: TableStore, table: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a catalog table as about ``total size / target_bytes`` files and point its name to them.

    Whole small files are put together, so no row is shuffled.
    """
    df = store.read(table)
    return store.write(table, df.coalesce(files_for(stored_bytes(df), target_bytes)))


def cluster_by_range(df: DataFrame, columns: list[str], target: str, files: int) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted by ``columns`` (NULLs first).

    Every file then holds one contiguous, sorted key range.  A key with more
    rows than a file should hold is continued in the next ones.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    df.repartitionByRange(files, *order, F.xxhash64(*df.columns)).sortWithinPartitions(*order) \
        .write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def _as_number(c: str, dtype: str) -> Column:
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(c).cast("timestamp"))
    if dtype == "date":
        return F.unix_date(F.col(c))
    return F.col(c).cast("double")


def z_value(df: DataFrame, columns: list[str], bits: int = 16) -> DataFrame:
    """Add ``__z``: the bit-interleaved (Morton) code of the columns' scaled values.

    Each column is scaled to ``bits`` bits between its minimum and maximum,
    found by one aggregate that joins back as a one-row broadcast; NULLs take
    code 0.
    """
    types = dict(df.dtypes)
    nums = {c: _as_number(c, types[c]) for c in columns}
    bounds = df.agg(*[F.min(v).alias(f"__lo{i}") for i, v in enumerate(nums.values())],
                    *[F.max(v).alias(f"__hi{i}") for i, v in enumerate(nums.values())])
    scaled = df.crossJoin(F.broadcast(bounds))
    top = (1 << bits) - 1
    codes = []
    for i, v in enumerate(nums.values()):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        codes.append(F.coalesce(F.floor((v - lo) / span * top).cast("long"), F.lit(0)))
    z = F.lit(0).cast("long")
    k = len(codes)
    for bit in range(bits):
        for j, code in enumerate(codes):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(code, bit).bitwiseAND(F.lit(1)), bit * k + j))
    out = scaled.withColumn("__z", z)
    return out.drop(*[f"__lo{i}" for i in range(k)], *[f"__hi{i}" for i in range(k)])


def zorder(df: DataFrame, columns: list[str], target: str, files: int) -> DataFrame:
    """Rewrite ``df`` so rows close in all ``columns`` share files (Z-order).

    Outliers can leave many rows with one code.  Those are dealt to files by the
    columns themselves, and equal ones are continued in the next file.
    """
    z = z_value(df, columns)
    z.repartitionByRange(files, "__z", *columns, F.xxhash64(*df.columns)).sortWithinPartitions("__z").drop("__z") \
        .write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def file_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per stored file: row count and min/max of ``columns``."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows with the same multiplicities."""
    sides = a.withColumn("__side", F.lit(1)).unionAll(b.withColumn("__side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("__side").alias("__more")).where("__more <> 0").isEmpty()
