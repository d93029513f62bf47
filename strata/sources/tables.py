"""Reading the stored feed tables and writing stored results.

A feed folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of a feed folder."""
    return spark.read.parquet(table_path(base, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` (a folder this run owns) and return the stored rows.

    Materialized-view semantics: every call fully recomputes and replaces the
    stored result.  Callers pass a fresh folder per version, so readers of an
    older version are never disturbed and a table is never overwritten while
    it is being read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
