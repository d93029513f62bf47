"""Month-end reports on a few invented transactions with known results."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import statements

TRANSACTIONS = "transaction_id long, account_id long, transaction_date string, amount double, received_at timestamp"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_balances_chain_through_quiet_months(spark):
    accounts = spark.createDataFrame([(1, 100.0), (2, None), (3, 5.0)], "account_id long, balance double")
    rows = [(1, 1, "2024-09-05T10:00:00", 30.0, at("2024-09-05")), (1, 1, "2024-09-05T10:00:00", 40.0, at("2024-09-09")),
            (2, 1, "2024-11-30T23:59:59", -15.5, at("2024-12-01")), (2, 1, "2024-11-30T23:59:59", -15.5, at("2024-12-01")),
            (3, 2, "2024-12-01 00:00:00", None, at("2024-12-02")), (4, 9, "2024-12-01T00:00:00", 1.0, at("2024-12-02")),
            (5, 3, "2025-01-01T00:00:00", 1.0, at("2025-01-02")), (None, 3, "2024-12-01T00:00:00", 1.0, at("2024-12-02"))]
    got = statements.monthly_account_statements(accounts, spark.createDataFrame(rows, TRANSACTIONS))
    money = [tuple(None if x is None else float(x) if isinstance(x, Decimal) else x for x in r)
             for r in got.orderBy("account_id", "month").collect()]
    assert money == [(1, "2024-09", 75.5, 40.0, 0.0, 1, 115.5), (1, "2024-10", 115.5, 0.0, 0.0, 0, 115.5),
                     (1, "2024-11", 115.5, 0.0, 15.5, 1, 100.0), (1, "2024-12", 100.0, 0.0, 0.0, 0, 100.0),
                     (2, "2024-12", None, 0.0, 0.0, 1, None)]


def test_restatement_shows_late_and_corrected_rows(spark):
    accounts = spark.createDataFrame([(1, 5), (2, None)], "account_id long, branch_id long")
    branches = spark.createDataFrame([(5, "WEST")], "branch_id long, region string")
    rows = [(1, 1, "2024-03-31T23:00:00", 10.0, at("2024-03-31T23:30:00")),
            (1, 1, "2024-03-31T23:00:00", 12.0, at("2024-04-01T00:00:00")),  # corrected at the instant of the close
            (2, 1, "2024-03-05T00:00:00", 5.0, at("2024-05-01")),            # late
            (3, 2, "2024-03-05T00:00:00", 1.0, at("2024-03-06")),
            (3, 2, "2024-04-05T00:00:00", 1.0, at("2024-04-06")),            # moved to the next month
            (4, 1, "2024-03-05T00:00:00", None, at("2024-03-06"))]
    table = spark.createDataFrame(rows, TRANSACTIONS)
    for copies in (table, table.union(table).repartition(3)):
        got = statements.month_close_restatement(accounts, branches, copies).orderBy("month", F.col("branch_region").asc_nulls_first())
        assert [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in got.collect()] == [
            ("2024-03", None, 1, 1.0, 0, 0.0, -1.0), ("2024-03", "WEST", 2, 10.0, 3, 17.0, 7.0),
            ("2024-04", None, 1, 1.0, 1, 1.0, 0.0)]
