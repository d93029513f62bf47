import datetime as dt

from strata.plans import gold, silver


def test_clean_transactions_edge_rows(spark):
    rows = [(1, 10, "2024-01-01T00:00:00", " purchase ", 5.0, None, " online ", "x"),
            (2, 10, "bad", "fee", 0.0, "  ", None, None),
            (3, 11, "2024-02-01 12:00:00", "fee", -5.0, "\tshop", "atm", None),
            (4, None, "2024-03-01T00:00:00", "fee", None, " shop ", "Pos", None)]
    df = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date string, "
                                     "transaction_type string, amount double, merchant string, "
                                     "channel string, description string")
    out = {r["transaction_id"]: r for r in silver.clean_transactions(df).collect()}
    assert [out[i]["is_credit"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert out[2]["transaction_date"] is None and out[2]["txn_year_month"] is None
    assert out[1]["merchant"] == "UNKNOWN" and out[2]["merchant"] == "UNKNOWN"
    assert out[3]["merchant"] == "\tSHOP" and out[4]["merchant"] == "SHOP"
    assert out[1]["channel"] == "ONLINE" and out[2]["channel"] is None
    assert out[3]["txn_year_month"] == "2024-02"


def test_enriched_keeps_orphans_and_repeats(spark):
    t = spark.createDataFrame([(1, 99, "2024-01-01T00:00:00", "fee", -1.0, "m", "atm", None)] * 2,
                              "transaction_id long, account_id long, transaction_date string, "
                              "transaction_type string, amount double, merchant string, "
                              "channel string, description string")
    a = spark.createDataFrame([(1, 1, 1, "000000001234", "cd", 1.0, "active", dt.date(2020, 1, 1))],
                              "account_id long, customer_id long, branch_id long, account_number string, "
                              "account_type string, balance double, status string, open_date date")
    c = spark.createDataFrame([(1, "a", "b", "e@x", "p", "s", None, "ad", "c", "st", "00001", dt.date(2020, 1, 1))],
                              "customer_id long, first_name string, last_name string, email string, "
                              "phone string, ssn string, date_of_birth date, address string, city string, "
                              "state string, zip_code string, signup_date date")
    b = spark.createDataFrame([(1, "n", "c", "s", "west", dt.date(2020, 1, 1))],
                              "branch_id long, branch_name string, city string, state string, region string, "
                              "open_date date")
    fact = gold.transactions_enriched(silver.clean_transactions(t), silver.clean_accounts(a),
                                      silver.clean_customers(c), silver.clean_branches(b)).collect()
    assert len(fact) == 2
    assert all(r["account_id"] is None and r["customer_id"] is None and r["branch_region"] is None
               for r in fact)


def test_dormancy_limits_are_strict(spark):
    days = [-1, 90, 91, 180, 181]
    as_of = dt.date(2025, 1, 1)
    accounts = spark.createDataFrame(
        [(i, 1, 1, "1", "cd", 0.0, "active", dt.date(2020, 1, 1)) for i in range(len(days) + 1)],
        "account_id long, customer_id long, branch_id long, account_number string, account_type string, "
        "balance double, status string, open_date date")
    txns = spark.createDataFrame(
        [(i, (as_of - dt.timedelta(days=d)).isoformat() + "T12:00:00") for i, d in enumerate(days)],
        "account_id long, transaction_date string")
    from pyspark.sql import functions as F
    txns = txns.withColumns({"transaction_id": F.lit(1).cast("long"), "transaction_type": F.lit("fee"),
                             "amount": F.lit(1.0), "merchant": F.lit("m"), "channel": F.lit("atm"),
                             "description": F.lit(None).cast("string")})
    customers = spark.createDataFrame([], "customer_id long, full_name string")
    alerts = gold.dormant_account_alerts(silver.clean_accounts(accounts), customers,
                                         silver.clean_transactions(txns), as_of)
    flags = {r["account_id"]: r["activity_flag"] for r in alerts.collect()}
    assert [flags[i] for i in range(6)] == ["ACTIVE", "ACTIVE", "AT_RISK", "AT_RISK", "DORMANT",
                                            "NEVER_USED"]
