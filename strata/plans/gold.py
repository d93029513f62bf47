"""Gold layer: the enriched star fact, the three marts and the secure customer data.

Plan shape.  The three dimensions are joined to each other first (they are
dimension-sized), giving one wide account dimension; the fact then makes a
single join to it, so the large transaction table shuffles at most once
instead of three times.  ``lookup_join`` broadcasts the dimension only when
its measured size is small and splits hot accounts otherwise.  The marts sum
the fact up per account, combined on the map side, and only then join one row
per account to its region and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import as_date_literal, days_between
from strata.functions.masking import (mask_account, mask_address, mask_email, mask_phone, mask_ssn,
                                      register_mask_functions)
from strata.functions.money import money_avg_of_sums, money_sum, money_sum_where
from strata.operators.joins import lookup_join
from strata.plans import silver
from strata.plans.silver import AS_OF
from strata.session import ensure_utc
from strata.sources.catalog import TableStore, shared_store
from strata.sources.tables import read_table

SECURE_VIEW = "customers_secure_v"
ENRICHED_COLUMNS = [
    "transaction_id", "transaction_date", "txn_year_month", "transaction_type", "amount",
    "is_credit", "merchant", "channel", "description", "account_id", "account_number_masked",
    "account_type", "account_status", "account_is_active", "customer_id", "customer_name",
    "customer_email_domain", "customer_age", "customer_state", "branch_id", "branch_name",
    "branch_region", "branch_state",
]


def account_dimension(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """One wide row per cleaned account with its customer and branch attributes.

    The account's own key is ``__account_key``; customer and branch ids come
    from the matched dimension rows (NULL when unmatched).
    """
    acc = accounts.select(
        F.col("account_id").alias("__account_key"),
        F.col("customer_id").alias("__account_customer"),
        F.col("branch_id").alias("__account_branch"),
        mask_account("account_number").alias("account_number_masked"),
        "account_type",
        F.col("status").alias("account_status"),
        F.col("is_active").alias("account_is_active"),
    )
    cust = customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("email_domain").alias("customer_email_domain"),
        F.col("age").alias("customer_age"),
        F.col("state").alias("customer_state"),
    )
    br = branches.select(
        "branch_id", "branch_name",
        F.col("region").alias("branch_region"),
        F.col("state").alias("branch_state"),
    )
    dim = lookup_join(acc, cust, "__account_customer", "customer_id")
    dim = lookup_join(dim, br, "__account_branch", "branch_id")
    return dim.drop("__account_customer", "__account_branch")


def account_regions(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """(__account, branch_region) per account; no region where the branch is missing or unknown."""
    return lookup_join(accounts.select(F.col("account_id").alias("__account"), F.col("branch_id").alias("__branch")),
                       branches.select("branch_id", F.col("region").alias("branch_region")), "__branch", "branch_id"
                       ).select("__account", "branch_region")


def transactions_enriched(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                          branches: DataFrame) -> DataFrame:
    """Star join: one row per cleaned transaction with account, customer and branch attributes."""
    dim = account_dimension(accounts, customers, branches)
    fact = transactions.withColumnRenamed("account_id", "__txn_account")
    joined = lookup_join(fact, dim, "__txn_account", "__account_key")
    return joined.withColumn("account_id", F.col("__account_key")).select(*ENRICHED_COLUMNS)


def enriched_from_feed(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    t = silver.silver_tables(spark, base, as_of)
    return transactions_enriched(t["transactions"], t["accounts"], t["customers"], t["branches"])


def activity_from_feed(spark: SparkSession, base: str, as_of=AS_OF, by: tuple[str, ...] = ()) -> DataFrame:
    t = silver.silver_tables(spark, base, as_of)
    return account_activity(t["transactions"], t["accounts"], t["customers"], t["branches"], by)


def account_activity(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                     branches: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per transacting account: its transaction totals with customer and branch attributes.

    Region and customer depend on the account alone, so the fact is summed up
    per account before it meets the dimension.  ``by`` names transaction
    columns, such as the month, that split an account's totals.
    """
    totals = (transactions.filter(F.col("account_id").isNotNull())
              .groupBy("account_id", *by)
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.count("amount").alias("amount_count"),
                   money_sum("amount").alias("net"),
                   money_sum_where(F.col("is_credit"), "amount").alias("credits"),
                   money_sum_where(~F.col("is_credit"), "amount").alias("debits"),
                   F.min("transaction_date").alias("first_date"),
                   F.max("transaction_date").alias("last_date")))
    dim = account_dimension(accounts, customers, branches)
    return totals.join(dim, F.col("account_id") == F.col("__account_key")).drop("__account_key")


def txn_summary_by_region(activity: DataFrame) -> DataFrame:
    """Regional KPIs over the activity of accounts with a known region."""
    return (activity.filter(F.col("branch_region").isNotNull())
            .groupBy("branch_region")
            .agg(F.count_distinct("customer_id").alias("unique_customers"),
                 F.count_distinct("account_id").alias("unique_accounts"),
                 F.sum("txn_count").alias("total_transactions"),
                 money_sum("credits").alias("total_credits"),
                 money_sum("debits").alias("total_debits"),
                 money_avg_of_sums("net", "amount_count").alias("avg_txn_amount"),
                 money_sum("net").alias("net_flow")))


def customer_lifetime_value(activity: DataFrame) -> DataFrame:
    """Per transacting customer: accounts, count, net change, inflow, outflow and span."""
    agg = (activity.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max("customer_name").alias("customer_name"),
                F.max("customer_state").alias("customer_state"),
                F.max("customer_age").alias("customer_age"),
                F.count_distinct("account_id").alias("account_count"),
                F.sum("txn_count").alias("total_transactions"),
                money_sum("net").alias("net_balance_change"),
                money_sum("credits").alias("total_inflow"),
                F.abs(money_sum("debits")).alias("total_outflow"),
                F.min("first_date").alias("first_transaction_date"),
                F.max("last_date").alias("last_transaction_date")))
    return agg.withColumn(
        "days_active",
        days_between(F.to_date("last_transaction_date"), F.to_date("first_transaction_date")))


def last_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Latest parsed transaction time per account; NULL when it never transacted.

    Aggregates the fact per account first (map-side combined, so a hot
    account costs nothing extra), then joins the small result to accounts.
    """
    latest = (transactions.filter(F.col("account_id").isNotNull())
              .groupBy(F.col("account_id").alias("__last_account"))
              .agg(F.max("transaction_date").alias("last_txn_date")))
    acc = accounts.select("account_id")
    return acc.join(latest, acc["account_id"] == latest["__last_account"], "left").drop("__last_account")


def activity_flag(days: F.Column) -> F.Column:
    """Dormancy flag from days since the last transaction (strict limits)."""
    return (F.when(days.isNull(), F.lit("NEVER_USED"))
            .when(days > 180, F.lit("DORMANT"))
            .when(days > 90, F.lit("AT_RISK"))
            .otherwise(F.lit("ACTIVE")))


def dormant_account_alerts(accounts: DataFrame, customers: DataFrame, transactions: DataFrame,
                           as_of=AS_OF) -> DataFrame:
    """Every account with days since its last transaction and an activity flag."""
    latest = (transactions.filter(F.col("account_id").isNotNull())
              .groupBy(F.col("account_id").alias("__last_account"))
              .agg(F.max("transaction_date").alias("last_txn_date")))
    acc = accounts.select("account_id", "customer_id", "account_type", "status", "balance")
    with_last = acc.join(latest, acc["account_id"] == latest["__last_account"], "left")
    names = customers.select(F.col("customer_id").alias("__cust_key"),
                             F.col("full_name").alias("customer_name"))
    joined = lookup_join(with_last, names, "customer_id", "__cust_key")
    days = days_between(as_date_literal(as_of), F.to_date("last_txn_date"))
    return joined.select(
        "account_id", "customer_id", "customer_name", "account_type", "status", "balance",
        "last_txn_date", days.alias("days_since_last_txn"),
        activity_flag(days).alias("activity_flag"))


def activity_flag_counts(alerts: DataFrame) -> DataFrame:
    """Accounts per activity flag, largest first."""
    return (alerts.groupBy("activity_flag").agg(F.count(F.lit(1)).alias("account_count"))
            .orderBy(F.desc("account_count"), F.asc("activity_flag")))


def birth_year(c="date_of_birth") -> F.Column:
    return F.year(F.col(c))


def customers_secure(customers: DataFrame) -> DataFrame:
    """The 13 allow-listed customer columns, masked (the analyst view)."""
    return customers.select(
        "customer_id", "full_name",
        mask_email("email").alias("email"),
        mask_phone("phone").alias("phone"),
        mask_ssn("ssn").alias("ssn"),
        birth_year().alias("birth_year"),
        mask_address("address").alias("address"),
        "city", "state", "zip_code", "email_domain", "age", "signup_date")


def customers_secure_table(customers: DataFrame, processed_at) -> DataFrame:
    """The masked customer table: masks applied in place, 16 columns."""
    from strata.functions.dates import timestamp_literal
    masked = customers.withColumns({
        "ssn": mask_ssn("ssn"),
        "phone": mask_phone("phone"),
        "address": mask_address("address"),
        "processDate": timestamp_literal(processed_at),
        "masked_email": mask_email("email"),
        "birth_year": birth_year(),
    })
    return masked.select(
        "customer_id", "first_name", "last_name", "phone", "ssn", "address", "city", "state",
        "zip_code", "signup_date", "processDate", "full_name", "email_domain", "age",
        F.col("masked_email").alias("email"), "birth_year")


def store_marts(store: TableStore, clean: dict[str, DataFrame], as_of, processed_at,
                keep_replaced: bool = True) -> dict[str, DataFrame]:
    """Recompute the fact and the three marts from the cleaned tables and store them under their names.

    Each account's activity is summed up once and stored, since all three marts start from it.
    """
    from strata.functions.dates import timestamp_literal
    stamp = timestamp_literal(processed_at)
    star = clean["transactions"], clean["accounts"], clean["customers"], clean["branches"]
    activity = store.write("account_activity", account_activity(*star), keep_replaced)
    last_dates = activity.select("account_id", F.col("last_date").alias("transaction_date"))
    marts = {"transactions_enriched": transactions_enriched(*star),
             "txn_summary_by_region": txn_summary_by_region(activity),
             "customer_lifetime_value": customer_lifetime_value(activity),
             "dormant_account_alerts": dormant_account_alerts(clean["accounts"], clean["customers"], last_dates, as_of)}
    return {name: store.write(name, mart.withColumn("processDate", stamp), keep_replaced) for name, mart in marts.items()}


def publish_secure_view(silver_store: TableStore, store: TableStore) -> DataFrame:
    """Register the masking functions and store the analyst view, which reads the current silver customers."""
    db = store.database
    register_mask_functions(store.spark, schema=db)
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {store.name(SECURE_VIEW)} AS SELECT customer_id, full_name, {db}.mask_email(email) AS email, "
        f"{db}.mask_phone(phone) AS phone, {db}.mask_ssn(ssn) AS ssn, CAST(year(date_of_birth) AS INT) AS birth_year, "
        f"{db}.mask_address(address) AS address, city, state, zip_code, email_domain, age, signup_date "
        f"FROM {silver_store.name('customers')}")
    return store.read(SECURE_VIEW)


# ---- jobs over a feed folder -------------------------------------------------

def transactions_enriched_job(spark: SparkSession, base: str) -> DataFrame:
    return enriched_from_feed(spark, base)


def txn_summary_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    """The regional mart, stored as a replaced table."""
    return shared_store(spark, "gold").write(
        "txn_summary_by_region", txn_summary_by_region(activity_from_feed(spark, base)))


def customer_lifetime_value_job(spark: SparkSession, base: str) -> DataFrame:
    """The customer mart, stored as a replaced table."""
    return shared_store(spark, "gold").write(
        "customer_lifetime_value", customer_lifetime_value(activity_from_feed(spark, base)))


def last_activity_job(spark: SparkSession, base: str) -> DataFrame:
    t = silver.silver_tables(spark, base)
    return last_activity(t["accounts"], t["transactions"])


def dormant_account_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """The alert mart, stored as a replaced table."""
    t = silver.silver_tables(spark, base)
    return shared_store(spark, "gold").write(
        "dormant_account_alerts", dormant_account_alerts(t["accounts"], t["customers"], t["transactions"]))


def activity_flag_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return activity_flag_counts(dormant_account_alerts_job(spark, base))


def customers_secure_view_job(spark: SparkSession, base: str) -> DataFrame:
    """The masked view in the catalog, over the cleaned customers stored in silver."""
    ensure_utc(spark)
    silver_store = shared_store(spark, "silver")
    silver_store.write("customers", silver.clean_customers(read_table(spark, base, "customers")))
    return publish_secure_view(silver_store, shared_store(spark, "gold"))


def customers_secure_table_job(spark: SparkSession, base: str,
                               processed_at: str = "2025-01-02 00:00:00") -> DataFrame:
    """The masked customer table, fully refreshed and stored."""
    ensure_utc(spark)
    masked = customers_secure_table(silver.clean_customers(read_table(spark, base, "customers")), processed_at)
    return shared_store(spark, "gold").write("customers_secure", masked)


# ---- reference SQL (DuckDB dialect) ----------------------------------------

def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


def _money_sum(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))"


def _money_avg(expr: str) -> str:
    s = f"sum(CAST(CAST({expr} AS DECIMAL(18,2)) * 100 AS HUGEINT))"
    n = f"count({expr})"
    rounded = (f"CASE WHEN {s} >= 0 THEN ({s} * 2 + {n}) // ({n} * 2) "
               f"ELSE -((-{s} * 2 + {n}) // ({n} * 2)) END")
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({rounded} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END"


ENRICHED_SQL = f"""
WITH t AS ({silver.CLEAN_TRANSACTIONS_SQL}),
a AS ({silver.CLEAN_ACCOUNTS_SQL}),
c AS ({silver.CLEAN_CUSTOMERS_SQL}),
b AS ({silver.CLEAN_BRANCHES_SQL})
SELECT t.transaction_id, t.transaction_date, t.txn_year_month, t.transaction_type, t.amount,
       t.is_credit, t.merchant, t.channel, t.description, a.account_id,
       '********' || right(a.account_number, 4) AS account_number_masked,
       a.account_type, a.status AS account_status, a.is_active AS account_is_active,
       c.customer_id, c.full_name AS customer_name, c.email_domain AS customer_email_domain,
       c.age AS customer_age, c.state AS customer_state, b.branch_id, b.branch_name,
       b.region AS branch_region, b.state AS branch_state
FROM t LEFT JOIN a ON t.account_id = a.account_id
LEFT JOIN c ON a.customer_id = c.customer_id
LEFT JOIN b ON a.branch_id = b.branch_id
"""

TXN_SUMMARY_BY_REGION_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT branch_region, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT account_id) AS unique_accounts, count(*) AS total_transactions,
       {_money_sum("CASE WHEN is_credit THEN amount END")} AS total_credits,
       {_money_sum("CASE WHEN NOT is_credit THEN amount END")} AS total_debits,
       {_money_avg("amount")} AS avg_txn_amount,
       {_money_sum("amount")} AS net_flow
FROM e WHERE branch_region IS NOT NULL GROUP BY branch_region
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT customer_id, max(customer_name) AS customer_name, max(customer_state) AS customer_state,
       max(customer_age) AS customer_age, count(DISTINCT account_id) AS account_count,
       count(*) AS total_transactions,
       {_money_sum("amount")} AS net_balance_change,
       {_money_sum("CASE WHEN is_credit THEN amount END")} AS total_inflow,
       abs({_money_sum("CASE WHEN NOT is_credit THEN amount END")}) AS total_outflow,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       CAST(date_diff('day', CAST(min(transaction_date) AS DATE), CAST(max(transaction_date) AS DATE)) AS INTEGER) AS days_active
FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LAST_ACTIVITY_SQL = f"""
WITH t AS ({silver.CLEAN_TRANSACTIONS_SQL})
SELECT a.account_id, l.last_txn_date
FROM accounts a LEFT JOIN (
  SELECT account_id, max(transaction_date) AS last_txn_date FROM t
  WHERE account_id IS NOT NULL GROUP BY account_id) l ON a.account_id = l.account_id
"""

DORMANT_ACCOUNT_ALERTS_SQL = f"""
WITH t AS ({silver.CLEAN_TRANSACTIONS_SQL}),
a AS ({silver.CLEAN_ACCOUNTS_SQL}),
c AS ({silver.CLEAN_CUSTOMERS_SQL}),
l AS (SELECT account_id, max(transaction_date) AS last_txn_date FROM t
      WHERE account_id IS NOT NULL GROUP BY account_id),
j AS (
  SELECT a.account_id, a.customer_id, c.full_name AS customer_name, a.account_type, a.status,
         a.balance, l.last_txn_date,
         CAST(date_diff('day', CAST(l.last_txn_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_last_txn
  FROM a LEFT JOIN l ON a.account_id = l.account_id
  LEFT JOIN c ON a.customer_id = c.customer_id)
SELECT *, CASE WHEN days_since_last_txn IS NULL THEN 'NEVER_USED'
               WHEN days_since_last_txn > 180 THEN 'DORMANT'
               WHEN days_since_last_txn > 90 THEN 'AT_RISK' ELSE 'ACTIVE' END AS activity_flag
FROM j
"""

ACTIVITY_FLAG_COUNTS_SQL = f"""
WITH d AS ({DORMANT_ACCOUNT_ALERTS_SQL})
SELECT activity_flag, count(*) AS account_count FROM d GROUP BY activity_flag
"""

_SECURE_SELECT = """
SELECT customer_id, full_name,
       left(email, 2) || '***@' || email_domain AS email,
       '(***) ***-' || right(phone, 4) AS phone,
       'XXX-XX-' || right(ssn, 4) AS ssn,
       CAST(year(date_of_birth) AS INTEGER) AS birth_year,
       regexp_replace(address, '^[0-9]+\\s+', '') AS address,
       city, state, zip_code, email_domain, age, signup_date
"""

CUSTOMERS_SECURE_VIEW_SQL = f"""
WITH c AS ({silver.CLEAN_CUSTOMERS_SQL})
{_SECURE_SELECT} FROM c
"""

CUSTOMERS_SECURE_TABLE_SQL = f"""
WITH c AS ({silver.CLEAN_CUSTOMERS_SQL})
SELECT customer_id, first_name, last_name,
       '(***) ***-' || right(phone, 4) AS phone,
       'XXX-XX-' || right(ssn, 4) AS ssn,
       regexp_replace(address, '^[0-9]+\\s+', '') AS address,
       city, state, zip_code, signup_date, TIMESTAMP '2025-01-02 00:00:00' AS processDate,
       full_name, email_domain, age,
       left(email, 2) || '***@' || email_domain AS email,
       CAST(year(date_of_birth) AS INTEGER) AS birth_year
FROM c
"""
