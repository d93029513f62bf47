"""Silver cleaning of the four banking entities.

Each cleaner keeps every input row (NULL keys and repeated rows included) and
every column, standardises casing and derives the columns later layers need.
Bad values become NULL rather than failing the job.  Cleaning is a single
projection, so it fuses into the scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import age_years, as_date_literal, days_between, parse_event_time, year_month
from strata.functions.text import blank_to_default, clean_lower, clean_upper, email_domain, full_name
from strata.session import ensure_utc
from strata.sources.tables import read_table

# The reporting date used when none is given.
AS_OF = "2025-01-01"


def clean_customers(customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """Upper-case names, city and state; lower-case email; add full name, domain and age."""
    cleaned = customers.withColumns({
        "first_name": clean_upper("first_name"),
        "last_name": clean_upper("last_name"),
        "email": clean_lower("email"),
        "city": clean_upper("city"),
        "state": clean_upper("state"),
    })
    return cleaned.withColumns({
        "full_name": full_name("first_name", "last_name"),
        "email_domain": email_domain("email"),
        "age": age_years("date_of_birth", as_of),
    })


def clean_accounts(accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Upper-case type and status; add account age in days and the active flag."""
    cleaned = accounts.withColumns({
        "account_type": clean_upper("account_type"),
        "status": clean_upper("status"),
    })
    return cleaned.withColumns({
        "account_age_days": days_between(as_date_literal(as_of), F.col("open_date")),
        "is_active": F.coalesce(F.col("status") == F.lit("ACTIVE"), F.lit(False)),
    })


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Parse the event time, default blank merchants, add credit flag and month.

    The arrival columns (``received_at``, ``source_file``) are dropped.
    """
    cleaned = transactions.withColumns({
        "transaction_date": parse_event_time("transaction_date"),
        "transaction_type": clean_upper("transaction_type"),
        "merchant": blank_to_default("merchant"),
        "channel": clean_upper("channel"),
    })
    cleaned = cleaned.withColumns({
        "is_credit": F.coalesce(F.col("amount") > F.lit(0), F.lit(False)),
        "txn_year_month": year_month("transaction_date"),
    })
    return cleaned.select(
        "transaction_id", "account_id", "transaction_date", "transaction_type", "amount",
        "merchant", "channel", "description", "is_credit", "txn_year_month")


def clean_branches(branches: DataFrame) -> DataFrame:
    """Upper-case branch name, city, state and region."""
    return branches.withColumns({
        "branch_name": clean_upper("branch_name"),
        "city": clean_upper("city"),
        "state": clean_upper("state"),
        "region": clean_upper("region"),
    })


def clean_customers_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return clean_customers(read_table(spark, base, "customers"))


def clean_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return clean_accounts(read_table(spark, base, "accounts"))


def clean_transactions_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return clean_transactions(read_table(spark, base, "transactions"))


def clean_branches_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return clean_branches(read_table(spark, base, "branches"))


def silver_tables(spark: SparkSession, base: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """The four cleaned entities, read lazily from a feed folder."""
    ensure_utc(spark)
    return {
        "customers": clean_customers(read_table(spark, base, "customers"), as_of),
        "accounts": clean_accounts(read_table(spark, base, "accounts"), as_of),
        "branches": clean_branches(read_table(spark, base, "branches")),
        "transactions": clean_transactions(read_table(spark, base, "transactions")),
    }


# Reference SQL (DuckDB dialect) for the cleaned entities; the views of the raw
# tables are registered under their own names.
CLEAN_CUSTOMERS_SQL = """
SELECT customer_id,
       upper(trim(first_name, ' ')) AS first_name,
       upper(trim(last_name, ' ')) AS last_name,
       lower(trim(email, ' ')) AS email,
       phone, ssn, date_of_birth, address,
       upper(trim(city, ' ')) AS city,
       upper(trim(state, ' ')) AS state,
       zip_code, signup_date,
       concat_ws(' ', upper(trim(first_name, ' ')), upper(trim(last_name, ' '))) AS full_name,
       CASE WHEN strpos(lower(trim(email, ' ')), '@') > 0
            THEN split_part(lower(trim(email, ' ')), '@', 2) END AS email_domain,
       CAST(floor(date_diff('day', date_of_birth, DATE '2025-01-01') / 365.25) AS INTEGER) AS age
FROM customers
"""

CLEAN_ACCOUNTS_SQL = """
SELECT account_id, customer_id, branch_id, account_number,
       upper(trim(account_type, ' ')) AS account_type, balance,
       upper(trim(status, ' ')) AS status, open_date,
       CAST(date_diff('day', open_date, DATE '2025-01-01') AS INTEGER) AS account_age_days,
       coalesce(upper(trim(status, ' ')) = 'ACTIVE', false) AS is_active
FROM accounts
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id,
       try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS transaction_date,
       upper(trim(transaction_type, ' ')) AS transaction_type, amount,
       coalesce(nullif(upper(trim(merchant, ' ')), ''), 'UNKNOWN') AS merchant,
       upper(trim(channel, ' ')) AS channel, description,
       coalesce(amount > 0, false) AS is_credit,
       strftime(try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']), '%Y-%m') AS txn_year_month
FROM transactions
"""

CLEAN_BRANCHES_SQL = """
SELECT branch_id, upper(trim(branch_name, ' ')) AS branch_name,
       upper(trim(city, ' ')) AS city, upper(trim(state, ' ')) AS state,
       upper(trim(region, ' ')) AS region, open_date
FROM branches
"""
