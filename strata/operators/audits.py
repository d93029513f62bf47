"""Generic table audits: inventory, NULL and blank counts, orphans, leaks, hygiene, files.

Every audit is one aggregate pass per table, and cross-table audits
aggregate the child side by key before they join, so a foreign key that
holds a third of the rows costs one partially aggregated row, not a hot
shuffle partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import trim_spaces
from strata.sources.files import list_in_few_tasks


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(spark: SparkSession, expected: list[str], database: str) -> DataFrame:
    """Row count per expected table of ``database``; MISSING for absent ones."""
    frames = []
    for name in expected:
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            frames.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), F.lit("OK").alias("status"),
                                  "row_count"))
        else:
            frames.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit("MISSING").alias("status"),
                F.lit(None).cast("bigint").alias("row_count")))
    return union_all(frames)


def null_counts(df: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """NULL (or, for text, blank) values per column, in one pass over ``df``."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(columns):
        bad: Column = F.col(c).isNull()
        if types[c] == "string":
            bad = bad | (trim_spaces(c) == F.lit(""))
        aggs.append(F.count_if(bad).alias(f"__n{i}"))
    counts = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(columns))
    return counts.select(
        F.lit(entity).alias("entity"),
        F.expr(f"stack({len(columns)}, {pieces}) AS (column_name, null_count)"),
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows"),
    ).select("entity", "column_name", F.col("null_count").cast("bigint"), "total_rows")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str, label: str) -> DataFrame:
    """Child rows whose foreign key matches no parent key (a NULL key is an orphan).

    The child is counted per key first and the counts are outer-joined to
    the distinct parent keys (an anti join would be pushed below the
    aggregate and shuffle every child row by its key).
    """
    per_key = child.groupBy(F.col(fk).alias("__fk")).agg(F.count(F.lit(1)).alias("__rows"))
    keys = parent.select(F.col(pk).alias("__pk")).distinct()
    orphans = per_key.join(keys, F.col("__fk") == F.col("__pk"), "left").filter(F.col("__pk").isNull())
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_count")) \
        .select(F.lit(label).alias("relationship"), "orphan_count")


def masked_shape_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Counts of non-NULL values failing their masked-shape test, plus rows checked."""
    aggs = [F.count_if(F.col(c).isNotNull() & ~ok).alias(name)
            for name, (c, ok) in checks.items()]
    return df.agg(*aggs, F.count(F.lit(1)).alias("total_rows_checked"))


def text_hygiene(df: DataFrame, column: str, stage: str) -> DataFrame:
    """Untrimmed, empty, NULL, distinct and total values of one text column."""
    c = F.col(column)
    trimmed = trim_spaces(column)
    return df.agg(
        F.count_if(c.isNotNull() & (trimmed != c)).alias("untrimmed"),
        F.count_if(c.isNotNull() & (trimmed == F.lit(""))).alias("empty"),
        F.count_if(c.isNull()).alias("null_count"),
        F.count_distinct(c).alias("distinct_values"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(F.lit(stage).alias("stage"), "*")


def latest_stamp(tables: dict[str, DataFrame], stamp: str = "processDate") -> DataFrame:
    """Greatest load stamp per table, oldest first (one aggregate per table)."""
    frames = [df.agg(F.max(stamp).alias("last_updated")).select(
        F.lit(name).alias("table_name"), "last_updated") for name, df in tables.items()]
    w = Window.orderBy(F.asc("last_updated"), F.asc("table_name"))
    # one row per table: the window below sees a handful of rows
    return union_all(frames).select("table_name", "last_updated",
                                    F.row_number().over(w).cast("int").alias("position"))


def file_health(df: DataFrame, table_name: str, small_bytes: int = 8 * 1024 * 1024) -> DataFrame:
    """File count and size of a stored table, from the scan's file metadata.

    Grouping by ``_metadata.file_path`` runs on the executors, so the number
    of files never matters to the driver.
    """
    files = (df.select(F.col("_metadata.file_path").alias("f"),
                       F.col("_metadata.file_size").alias("s"))
             .groupBy("f").agg(F.max("s").alias("s"), F.count(F.lit(1)).alias("n")))
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("s").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("s") < small_bytes).alias("small_files"),
        F.sum("n").cast("bigint").alias("row_count"),
    ).select(F.lit(table_name).alias("table_name"), "file_count", "total_bytes",
             (F.col("total_bytes") / F.col("file_count")).alias("avg_file_bytes"),
             "small_files", "row_count")


def load_history(df: DataFrame, stamp: str = "processDate", k: int = 5) -> DataFrame:
    """The ``k`` latest loads with the rows each added (rows surviving per stamp)."""
    per_load = df.groupBy(stamp).agg(F.count(F.lit(1)).alias("row_count"))
    head = per_load.orderBy(F.desc(stamp)).limit(k)
    return head.select(F.row_number().over(Window.orderBy(F.desc(stamp))).cast("int").alias("position"),
                       stamp, "row_count")


def folder_listing(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Data files and bytes per named folder; status OK, EMPTY or MISSING.

    Existence is a metadata call per folder; the listing of files is a
    distributed ``binaryFile`` scan that never reads file contents.  Hidden
    files and names starting with '_' or '.' are not data files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    frames = []
    for name, folder in folders.items():
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(conf).exists(path):
            frames.append(spark.range(1).select(
                F.lit(name).alias("source_name"), F.lit("MISSING").alias("status"),
                F.lit(0).cast("bigint").alias("file_count"), F.lit(0).cast("bigint").alias("total_bytes")))
            continue
        list_in_few_tasks(spark)
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(folder).select("path", "length"))
        listing = listing.filter(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[._]"))
        agg = listing.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("b"))
        frames.append(agg.select(
            F.lit(name).alias("source_name"),
            F.when(F.col("n") > 0, F.lit("OK")).otherwise(F.lit("EMPTY")).alias("status"),
            F.when(F.col("n") > 0, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("file_count"),
            F.when(F.col("n") > 0, F.col("b")).otherwise(F.lit(0)).cast("bigint").alias("total_bytes")))
    return union_all(frames)


def column_profile(df: DataFrame) -> DataFrame:
    """NULL count, exact distinct count, min and max (as text) of every column.

    Minimum and maximum are taken in the column's own type (code-point
    order for text, value order for numbers and times) and only then
    written as text.  Distinct values are counted column by column, so that a
    shuffle carries single values instead of a whole row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (c, _) in enumerate(df.dtypes):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__null{i}"),
                 F.min(c).cast("string").alias(f"__min{i}"),
                 F.max(c).cast("string").alias(f"__max{i}")]
    pieces = ", ".join(f"'{c}', '{t}', `__null{i}`, `__min{i}`, `__max{i}`" for i, (c, t) in enumerate(df.dtypes))
    ranges = df.agg(*aggs).select(
        F.col("__rows").alias("row_count"),
        F.expr(f"stack({len(df.columns)}, {pieces}) AS (column_name, data_type, null_count, min_value, max_value)"))
    distinct = union_all([df.agg(F.count_distinct(F.col(c)).alias("distinct_count"))
                          .select(F.lit(c).alias("column_name"), "distinct_count") for c in df.columns])
    return ranges.join(F.broadcast(distinct), "column_name").select(
        "column_name", "data_type", "row_count", F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"), "min_value", "max_value")
