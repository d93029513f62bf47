"""Explicit schemas of the banking feeds, equal to the stored tables' own types."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("ssn", T.StringType()),
    T.StructField("date_of_birth", T.DateType()), T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()), T.StructField("signup_date", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("branch_id", T.LongType()), T.StructField("account_number", T.StringType()),
    T.StructField("account_type", T.StringType()), T.StructField("balance", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("open_date", T.DateType()),
])

BRANCHES = T.StructType([
    T.StructField("branch_id", T.LongType()), T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("open_date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("transaction_date", T.StringType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("merchant", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("source_file", T.StringType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("operation", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("batch_id", T.IntegerType()), T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("segment", T.StringType()),
])

FEEDS = {"customers": CUSTOMERS, "accounts": ACCOUNTS, "branches": BRANCHES,
         "transactions": TRANSACTIONS}

# Key columns and, where keys repeat by design, the sequence that picks a winner.
KEYS = {"customers": ["customer_id"], "accounts": ["account_id"], "branches": ["branch_id"],
        "transactions": ["transaction_id"]}
SEQUENCES = {"transactions": "received_at"}
