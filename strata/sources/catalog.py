"""Catalog tables whose data lives in versioned folders under one layer root.

Parquet has no in-place merge, and Spark refuses to overwrite a table it is
reading.  A write therefore goes to a new version folder and the catalog
table is then pointed at it, so readers see either the old or the new
version, never a half-written one.  One writer per table is assumed.

Replaced versions stay, for readers that still use them, unless a write asks
for their removal.  Only versions written by this process are removed; older
ones are named in the log for their owner to delete.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import shared_root

# Version folders written by this process, by their unique names.
_WRITTEN: dict[str, str] = {}


class TableStore:
    """The tables of one layer: a catalog database plus a root folder."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")

    def create(self) -> "TableStore":
        """Create the layer's database if it does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        return self

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def version(self, table: str) -> str:
        """The folder of the table's current version."""
        detail = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}")
        return detail.where("col_name = 'Location'").first()["data_type"]

    def write(self, table: str, df: DataFrame, keep_replaced: bool = True) -> DataFrame:
        """Store ``df`` as the next version of ``table`` and return the stored rows."""
        folder = f"v-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        _WRITTEN[folder] = path
        replaced = self.version(table) if self.exists(table) else None
        if replaced and self.read(table).schema.simpleString() != df.schema.simpleString():
            # the table is external, so its files stay; a new location alone would keep the old columns
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
        if replaced and not keep_replaced:
            self._remove(replaced)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to the current version of ``table``, leaving its files as they are."""
        df.select(*self.read(table).columns).write.mode("append").parquet(self.version(table))
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        return self.read(table)

    def _remove(self, version: str) -> None:
        path = _WRITTEN.pop(version.rsplit("/", 1)[-1], None)
        if path is None:
            logging.getLogger(__name__).warning("%s is replaced; delete it, since another run wrote it", version)
            return
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shared_store(spark: SparkSession, layer: str) -> TableStore:
    """The tables of ``layer`` that single jobs keep: database ``strata_<layer>`` under the shared folder."""
    return TableStore(spark, f"strata_{layer}", f"{shared_root(spark)}/strata/{layer}").create()
