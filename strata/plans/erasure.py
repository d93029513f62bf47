"""Erasure of customers who left, from every stored table.

A customer is erased when the last change in the change log is a delete.  The
customer table and the log lose all rows of such ids; accounts and payments
keep their rows for the books, without the id.  The log is rewritten last: as
long as it holds the deletes, a run that broke off can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.changes import latest_per_key
from strata.operators.joins import lookup_join
from strata.plans import changes, gold, silver
from strata.session import ensure_utc
from strata.sources.catalog import TableStore

#: Tables that keep their rows, then those that lose them; the change log comes last.
DETACHED = ("accounts", "loan_payments")
REMOVED = ("customers", "customer_updates")


def erased_ids(updates: DataFrame) -> DataFrame:
    """(__erased): ids whose last change is a delete."""
    last = latest_per_key(updates, [changes.KEY], [changes.SEQUENCE, changes.TIEBREAK])
    return last.where(changes.is_delete()).select(F.col(changes.KEY).alias("__erased"))


def erase_customers(store: TableStore) -> DataFrame:
    """Erase from the four tables of ``store``; returns rows before, removed, detached and after per table.

    Replaced versions are removed, so no stored file holds an erased id.
    """
    spark = store.spark
    ensure_utc(spark)
    report = []
    for name in (*DETACHED, *REMOVED):
        old = store.read(name)
        before = old.agg(F.count(F.lit(1)).alias("rows"), F.count(changes.KEY).alias("named")).first()
        marked = lookup_join(old, erased_ids(store.read("customer_updates")), changes.KEY, "__erased")
        kept = F.col("__erased").isNull()
        if name in DETACHED:
            marked = marked.withColumn(changes.KEY, F.when(kept, F.col(changes.KEY)))
        else:
            marked = marked.where(kept)
        after = (store.write(name, marked.select(*old.columns), keep_replaced=False)
                 .agg(F.count(F.lit(1)).alias("rows"), F.count(changes.KEY).alias("named")).first())
        removed = before["rows"] - after["rows"]
        report.append((name, before["rows"], removed, before["named"] - after["named"] - removed if name in DETACHED else 0,
                       after["rows"]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, "
                                         "rows_detached bigint, rows_after bigint")


def republish_customers(store: TableStore, published: TableStore, processed_at) -> None:
    """Rebuild the tables derived from customers and their changes, leaving no earlier version."""
    customers = silver.clean_customers(store.read("customers"))
    published.write("customers_secure", gold.customers_secure_table(customers, processed_at), keep_replaced=False)
    published.write("customer_history", changes.scd2_history(store.read("customer_updates")), keep_replaced=False)
