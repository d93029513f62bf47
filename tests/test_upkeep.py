"""Jobs that keep stored tables current: versioned tables, external copies, erasure and quarantine."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import erasure, quarantine
from strata.sources.catalog import TableStore
from strata.sources.files import path_exists

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, f"strata_test_{uuid.uuid4().hex[:8]}", scratch).create()


def day(n):
    return dt.datetime(2024, 1, n)


def test_a_new_version_may_have_other_columns(spark, store):
    store.write("t", spark.range(2))
    first = store.version("t")
    wider = store.write("t", spark.range(3).withColumn("name", F.lit("x")))
    assert wider.columns == ["id", "name"] and wider.where("name = 'x'").count() == 3
    assert path_exists(spark, first)
    second = store.version("t")
    assert store.write("t", store.read("t").where("id > 0"), keep_replaced=False).count() == 2
    assert path_exists(spark, first) and not path_exists(spark, second)
    assert store.append("t", spark.createDataFrame([("y", 9)], "name string, id long")).count() == 3


def test_versions_of_other_runs_are_never_removed(spark, store, caplog):
    spark.range(2).write.parquet(f"{store.root}/t/v-theirs")
    spark.sql(f"CREATE TABLE {store.name('t')} USING parquet LOCATION '{store.root}/t/v-theirs'")
    store.write("t", spark.range(1), keep_replaced=False)
    assert path_exists(spark, f"{store.root}/t/v-theirs") and "v-theirs" in caplog.text


def test_erasure_leaves_no_trace_and_repeats_without_change(spark, store):
    updates = [(1, 7, "INSERT", day(1)), (2, 7, "DELETE", day(2)), (3, 8, "DELETE", day(2)), (4, 8, "INSERT", day(2)),
               (5, 9, "DELETE", day(5)), (5, 9, "DELETE", day(5)), (6, 10, "DELETE", day(1)), (7, 10, "UPDATE", day(2))]
    store.write("customer_updates", spark.createDataFrame(updates, "change_id long, customer_id long, operation string, changed_at timestamp"))
    for name in ("customers", "accounts", "loan_payments"):
        store.write(name, spark.createDataFrame([(7, "a"), (7, "a"), (8, "b"), (10, "c"), (None, "d")], "customer_id long, v string"))
    report = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(store).collect()}
    assert report == {"customers": (5, 2, 0, 3), "accounts": (5, 0, 2, 5), "loan_payments": (5, 0, 2, 5), "customer_updates": (8, 4, 0, 4)}
    for name in report:
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/{name}")
        assert files.where("customer_id in (7, 9)").isEmpty() and files.count() == report[name][3]
    assert Counter(r.v for r in store.read("accounts").collect()) == Counter("aabcd")
    again = erasure.erase_customers(store).collect()
    assert all(r.rows_before == r.rows_after and r.rows_removed == r.rows_detached == 0 for r in again)


def test_every_row_is_booked_or_held_after_each_run(spark, scratch):
    rows = [(1, 1, day(1)), (1, 1, day(1)), (2, 2, day(1)), (2, 2, None), (None, None, None), (3, 3, day(1)), (4, None, day(1))]
    transactions = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date timestamp")
    ledger = quarantine.Ledger(spark, f"{scratch}/ledger")
    accounts = spark.createDataFrame([(1,), (2,), (2,)], "account_id long")
    ledger.judge(transactions, accounts.where("account_id = 1"), 1)
    later = spark.createDataFrame([(9, 2, day(2))], transactions.schema)
    for _ in range(2):  # the second time as after a failure
        ledger.judge(later, accounts, 2)
        both = ledger.booked().select(*transactions.columns).union(ledger.held().select(*transactions.columns))
        assert Counter(map(tuple, both.collect())) == Counter([*rows, (9, 2, day(2))])
    report = {r.reason: tuple(r)[1:] for r in quarantine.release_report(ledger, 1, 2).collect()}
    assert report == {"missing_transaction_id": (1, 1, 0), "missing_account_id": (2, 2, 0), "unknown_account": (3, 1, 1),
                      "bad_date": (2, 2, 0)}
