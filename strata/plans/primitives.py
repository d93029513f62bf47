"""Small jobs, one per building block of the banking pipelines, over the feed tables.

Each shows one primitive as the pipelines use it: projections and filters,
pattern tests, flags and casts, named subqueries, the scalar functions, the
joins, aggregates, previews and unions, the masks and their SQL functions,
and the table operations (scan by name, stamp, create and append, replace,
view, materialized result).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import masking
from strata.functions.dates import age_years, as_date_literal, days_between, parse_event_time, timestamp_literal
from strata.functions.money import cents, money_avg, money_sum
from strata.functions.text import blank_to_default, clean_lower, clean_upper, email_domain, full_name
from strata.plans import gold, silver
from strata.plans.diagnostics import register_feed_catalog
from strata.session import ensure_utc, new_work_dir
from strata.sources.catalog import TableStore
from strata.sources.tables import read_table

STAMP = "2025-01-02 00:00:00"


def _view(spark: SparkSession, base: str, name: str) -> str:
    """Register a feed table as a uniquely named temporary view and return its name."""
    view = f"strata_{name}_{uuid.uuid4().hex[:8]}"
    read_table(spark, base, name).createOrReplaceTempView(view)
    return view


# ---- tables -----------------------------------------------------------------

def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Read a table by its catalog name."""
    database = register_feed_catalog(spark, base, ["accounts"])
    return spark.table(f"{database}.accounts")


def ingest_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Stamp every row with one load time (one value per query)."""
    ensure_utc(spark)
    return read_table(spark, base, "customers").withColumn("processDate", timestamp_literal(STAMP))


def table_create_append(spark: SparkSession, base: str) -> DataFrame:
    """Create a layer schema and, on first load, the table by appending the rows."""
    store = TableStore(spark, f"strata_layer_{uuid.uuid4().hex[:8]}",
                       new_work_dir(spark, "create-append")).create()
    return store.write("branches", read_table(spark, base, "branches"))


def table_replace(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild a table from a query, twice; the second version replaces the first."""
    store = TableStore(spark, f"strata_replace_{uuid.uuid4().hex[:8]}",
                       new_work_dir(spark, "replace")).create()
    summary = gold.txn_summary_by_region(gold.activity_from_feed(spark, base))
    store.write("txn_summary_by_region", summary)
    return store.write("txn_summary_by_region", summary)


def view_create(spark: SparkSession, base: str) -> DataFrame:
    """A stored query evaluated on read: active cleaned accounts."""
    name = f"strata_active_accounts_{uuid.uuid4().hex[:8]}"
    silver.clean_accounts_job(spark, base).filter(F.col("is_active")).createOrReplaceTempView(name)
    return spark.table(name)


def materialized_view(spark: SparkSession, base: str) -> DataFrame:
    """Recompute and store a named batch result (the regional mart)."""
    store = TableStore(spark, f"strata_mv_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "mv")).create()
    return store.write("txn_summary_by_region",
                       gold.txn_summary_by_region(gold.activity_from_feed(spark, base)))


def with_staging_columns(df: DataFrame) -> DataFrame:
    """The staging step: a literal origin flag and the amount net of a 1% fee.

    A plain DataFrame-to-DataFrame function, so the same step serves batch
    and streaming inputs through ``DataFrame.transform``.
    """
    return df.withColumns({
        "origin": F.lit("core_banking"),
        "net_amount": (cents("amount") * F.lit(0.99).cast("decimal(3,2)")).cast("decimal(18,2)"),
    })


def staging_view(spark: SparkSession, base: str) -> DataFrame:
    """An unstored intermediate step registered as a view and read by a later step."""
    name = f"strata_staged_transactions_{uuid.uuid4().hex[:8]}"
    read_table(spark, base, "transactions").transform(with_staging_columns) \
        .createOrReplaceTempView(name)
    return spark.sql(f"SELECT transaction_id, amount, origin, net_amount FROM {name}")


# ---- projections, filters, predicates ---------------------------------------

def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """Select, alias, derive, drop and rename columns of the transaction feed."""
    ensure_utc(spark)
    t = read_table(spark, base, "transactions")
    return (t.select("transaction_id", "account_id", F.col("amount").alias("txn_amount"), "channel",
                     "description", "received_at")
            .withColumns({"abs_amount": F.abs("txn_amount"), "arrival_day": F.to_date("received_at")})
            .drop("description", "received_at")
            .withColumnsRenamed({"channel": "raw_channel"}))


def filter_predicates(spark: SparkSession, base: str) -> DataFrame:
    """NULL tests, comparisons, IN, AND, OR and NOT on transactions."""
    t = read_table(spark, base, "transactions")
    return t.filter(F.col("account_id").isNotNull()
                    & ((F.col("amount") < 0) | F.col("transaction_type").isin("fee", "Fee", "FEE"))
                    & ~F.col("channel").isNull())


# Patterns of the pattern report: (name, column, pattern, negated).
LIKE_PATTERNS = [
    ("email_has_at", "email", "%@%", False),
    ("email_without_at", "email", "%@%", True),
    ("phone_parenthesised", "phone", "(%", False),
    ("ssn_masked_prefix", "ssn", "XXX-XX-%", False),
    ("literal_star", "address", "%*%", False),
]


def like_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Rows of customers matching each prefix or infix pattern (NULL matches nothing)."""
    c = read_table(spark, base, "customers")
    aggs = []
    for name, col, pattern, negated in LIKE_PATTERNS:
        test = F.col(col).like(pattern)
        aggs.append(F.count_if(~test if negated else test).alias(name))
    wide = c.agg(*aggs)
    pieces = ", ".join(f"'{n}', `{n}`" for n, *_ in LIKE_PATTERNS)
    return wide.select(F.expr(f"stack({len(LIKE_PATTERNS)}, {pieces}) AS (pattern_name, matches)"))


def case_when_flags(spark: SparkSession, base: str) -> DataFrame:
    """First true branch wins; a NULL condition falls through to the default."""
    a = read_table(spark, base, "accounts")
    tier = (F.when(F.col("balance") >= 100000, F.lit("PRIVATE"))
            .when(F.col("balance") >= 10000, F.lit("PREMIER"))
            .when(F.col("balance") >= 0, F.lit("STANDARD"))
            .otherwise(F.lit("REVIEW")))
    return a.select("account_id", "balance", tier.alias("balance_tier"))


def cast_types(spark: SparkSession, base: str) -> DataFrame:
    """Number to int, number to text, and a safe text-to-number cast."""
    a = read_table(spark, base, "accounts")
    return a.select("account_id", F.col("account_id").cast("string").alias("account_key"),
                    F.col("balance").try_cast("int").alias("balance_int"),
                    F.col("account_number").try_cast("bigint").alias("account_number_num"))


def cte_scalar_subquery(spark: SparkSession, base: str) -> DataFrame:
    """Named subqueries and uncorrelated scalar counts."""
    acc, txn = _view(spark, base, "accounts"), _view(spark, base, "transactions")
    return spark.sql(f"""
        WITH active AS (SELECT account_id FROM {acc} WHERE upper(trim(status)) = 'ACTIVE'),
             used AS (SELECT DISTINCT account_id FROM {txn} WHERE account_id IS NOT NULL)
        SELECT (SELECT count(*) FROM active) AS active_accounts,
               (SELECT count(*) FROM used) AS accounts_with_transactions,
               (SELECT count(*) FROM active a JOIN used u ON a.account_id = u.account_id) AS active_and_used""")


# ---- scalar functions ---------------------------------------------------------

def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", clean_upper("first_name").alias("first_name"),
                    clean_upper("city").alias("city"), clean_lower("email").alias("email"))


def blank_to_default_job(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "transactions")
    return t.select("transaction_id", "merchant", blank_to_default("merchant").alias("merchant_clean"))


def concat_strings(spark: SparkSession, base: str) -> DataFrame:
    """``concat_ws`` skips NULLs; ``concat`` propagates them."""
    c = read_table(spark, base, "customers")
    return c.select("customer_id", full_name("first_name", "last_name").alias("joined_ws"),
                    F.concat("first_name", F.lit(" "), "last_name").alias("joined"))


def split_element(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", "email", email_domain(clean_lower("email")).alias("email_domain"))


def substring_ends(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", F.left("phone", F.lit(5)).alias("phone_head"),
                    F.right("ssn", F.lit(4)).alias("ssn_tail"),
                    F.substring("zip_code", 1, 3).alias("zip_prefix"))


def regex_replace(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", "address", masking.mask_address("address").alias("street"))


def parse_timestamp(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    t = read_table(spark, base, "transactions")
    return t.select("transaction_id", "transaction_date",
                    parse_event_time("transaction_date").alias("event_time"))


def date_parts(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    t = read_table(spark, base, "transactions").withColumn("ts", parse_event_time("transaction_date"))
    return t.select("transaction_id", F.date_format("ts", "yyyy-MM").alias("year_month"),
                    F.year("ts").alias("year"))


def days_between_job(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "accounts")
    return a.select("account_id", "open_date",
                    days_between(as_date_literal(silver.AS_OF), F.col("open_date")).alias("days_open"))


def age_years_job(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", "date_of_birth", age_years("date_of_birth", silver.AS_OF).alias("age"))


def round_abs(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "transactions")
    return t.select("transaction_id", "amount", F.round(cents("amount"), 1).alias("amount_1dp"),
                    F.abs(cents("amount")).alias("abs_amount"))


# ---- joins, aggregates, ordering, sets ----------------------------------------

def left_join(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their branch; accounts of unknown branches keep NULL branch columns."""
    a = read_table(spark, base, "accounts")
    b = read_table(spark, base, "branches").select(F.col("branch_id").alias("__b"), "branch_name", "region")
    return a.join(b, F.col("branch_id") == F.col("__b"), "left").drop("__b")


def anti_join(spark: SparkSession, base: str) -> DataFrame:
    """Transactions whose account does not exist (NULL accounts included)."""
    t = read_table(spark, base, "transactions")
    a = read_table(spark, base, "accounts").select(F.col("account_id").alias("__a"))
    return t.join(a, F.col("account_id") == F.col("__a"), "left_anti")


def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """COUNT, SUM, AVG, MIN and MAX of amount per cleaned transaction type."""
    t = read_table(spark, base, "transactions")
    return t.groupBy(clean_upper("transaction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("total_amount"),
        money_avg("amount").alias("avg_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct accounts and merchants per cleaned channel (NULLs ignored)."""
    t = read_table(spark, base, "transactions")
    return t.groupBy(clean_upper("channel").alias("channel")).agg(
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.count_distinct("merchant").alias("distinct_merchants"))


def conditional_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Credits, debits and zero-amount rows per event month, plus a global row."""
    ensure_utc(spark)
    t = silver.clean_transactions(read_table(spark, base, "transactions"))
    aggs = [F.sum(F.when(F.col("is_credit"), cents("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))
            .cast("decimal(18,2)").alias("credits"),
            F.sum(F.when(~F.col("is_credit") & F.col("amount").isNotNull(), cents("amount"))
                  .otherwise(F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("debits"),
            F.count_if(F.col("amount") == 0).alias("zero_amounts")]
    monthly = t.groupBy("txn_year_month").agg(*aggs)
    overall = t.agg(*aggs).select(F.lit("ALL").alias("txn_year_month"), "*")
    return monthly.unionByName(overall)


def limit_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` accounts by key (a preview; the limit is the feature)."""
    return read_table(spark, base, "accounts").orderBy("account_id").limit(n)


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Positional bag union of per-table row counts (names from the first branch)."""
    frames = [read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in ("customers", "accounts", "branches", "transactions")]
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


# ---- masks and SQL functions ------------------------------------------------

def _masked(spark: SparkSession, base: str, column: str, fn) -> DataFrame:
    c = read_table(spark, base, "customers")
    return c.select("customer_id", fn(column).alias(f"{column}_masked"))


def mask_ssn(spark: SparkSession, base: str) -> DataFrame:
    return _masked(spark, base, "ssn", masking.mask_ssn)


def mask_email(spark: SparkSession, base: str) -> DataFrame:
    c = silver.clean_customers(read_table(spark, base, "customers"))
    return c.select("customer_id", masking.mask_email("email").alias("email_masked"))


def mask_phone(spark: SparkSession, base: str) -> DataFrame:
    return _masked(spark, base, "phone", masking.mask_phone)


def mask_account(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "accounts")
    return a.select("account_id", masking.mask_account("account_number").alias("account_number_masked"))


def mask_address(spark: SparkSession, base: str) -> DataFrame:
    return _masked(spark, base, "address", masking.mask_address)


def sql_udf(spark: SparkSession, base: str) -> DataFrame:
    """The five masks registered as SQL functions and applied in a query."""
    masking.register_mask_functions(spark, temporary=True)
    c, a = _view(spark, base, "customers"), _view(spark, base, "accounts")
    return spark.sql(f"""
        SELECT c.customer_id, mask_ssn(c.ssn) AS ssn, mask_email(lower(trim(c.email))) AS email,
               mask_phone(c.phone) AS phone, mask_address(c.address) AS address,
               mask_account(a.account_number) AS account_number
        FROM {c} c JOIN {a} a ON a.customer_id = c.customer_id""")


# ---- reference SQL (DuckDB dialect) ----------------------------------------

INGEST_STAMP_SQL = "SELECT *, TIMESTAMP '2025-01-02 00:00:00' AS processDate FROM customers"
TABLE_SCAN_SQL = "SELECT * FROM accounts"
TABLE_CREATE_APPEND_SQL = "SELECT * FROM branches"
VIEW_CREATE_SQL = f"SELECT * FROM ({silver.CLEAN_ACCOUNTS_SQL}) WHERE is_active"
TABLE_REPLACE_SQL = gold.TXN_SUMMARY_BY_REGION_SQL
MATERIALIZED_VIEW_SQL = gold.TXN_SUMMARY_BY_REGION_SQL

PROJECT_COLUMNS_SQL = """
SELECT transaction_id, account_id, amount AS txn_amount, channel AS raw_channel,
       abs(amount) AS abs_amount, CAST(received_at AS DATE) AS arrival_day FROM transactions
"""

FILTER_PREDICATES_SQL = """
SELECT * FROM transactions WHERE account_id IS NOT NULL
  AND (amount < 0 OR transaction_type IN ('fee', 'Fee', 'FEE')) AND NOT (channel IS NULL)
"""

LIKE_PATTERNS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS pattern_name, count(*) FILTER (WHERE {'NOT ' if neg else ''}({c} LIKE '{p}')) AS matches FROM customers"
    for n, c, p, neg in LIKE_PATTERNS)

CASE_WHEN_FLAGS_SQL = """
SELECT account_id, balance, CASE WHEN balance >= 100000 THEN 'PRIVATE' WHEN balance >= 10000 THEN 'PREMIER'
                                 WHEN balance >= 0 THEN 'STANDARD' ELSE 'REVIEW' END AS balance_tier
FROM accounts
"""

CTE_SCALAR_SUBQUERY_SQL = """
WITH active AS (SELECT account_id FROM accounts WHERE upper(trim(status, ' ')) = 'ACTIVE'),
     used AS (SELECT DISTINCT account_id FROM transactions WHERE account_id IS NOT NULL)
SELECT (SELECT count(*) FROM active) AS active_accounts, (SELECT count(*) FROM used) AS accounts_with_transactions,
       (SELECT count(*) FROM active a JOIN used u ON a.account_id = u.account_id) AS active_and_used
"""

NORMALIZE_TEXT_SQL = """
SELECT customer_id, upper(trim(first_name, ' ')) AS first_name, upper(trim(city, ' ')) AS city,
       lower(trim(email, ' ')) AS email FROM customers
"""

BLANK_TO_DEFAULT_SQL = """
SELECT transaction_id, merchant, coalesce(nullif(upper(trim(merchant, ' ')), ''), 'UNKNOWN') AS merchant_clean
FROM transactions
"""

CONCAT_STRINGS_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS joined_ws,
       first_name || ' ' || last_name AS joined FROM customers
"""

SPLIT_ELEMENT_SQL = """
SELECT customer_id, email, CASE WHEN strpos(lower(trim(email, ' ')), '@') > 0
                                THEN split_part(lower(trim(email, ' ')), '@', 2) END AS email_domain
FROM customers
"""

SUBSTRING_ENDS_SQL = """
SELECT customer_id, left(phone, 5) AS phone_head, right(ssn, 4) AS ssn_tail,
       substr(zip_code, 1, 3) AS zip_prefix FROM customers
"""

REGEX_REPLACE_SQL = "SELECT customer_id, address, regexp_replace(address, '^[0-9]+\\s+', '') AS street FROM customers"

PARSE_TIMESTAMP_SQL = """
SELECT transaction_id, transaction_date,
       try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS event_time
FROM transactions
"""

DATE_PARTS_SQL = """
WITH t AS (SELECT transaction_id,
                  try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS ts
           FROM transactions)
SELECT transaction_id, strftime(ts, '%Y-%m') AS year_month, CAST(year(ts) AS INTEGER) AS year FROM t
"""

DAYS_BETWEEN_SQL = """
SELECT account_id, open_date, CAST(date_diff('day', open_date, DATE '2025-01-01') AS INTEGER) AS days_open
FROM accounts
"""

AGE_YEARS_SQL = """
SELECT customer_id, date_of_birth,
       CAST(floor(date_diff('day', date_of_birth, DATE '2025-01-01') / 365.25) AS INTEGER) AS age FROM customers
"""

LEFT_JOIN_SQL = """
SELECT a.*, b.branch_name, b.region FROM accounts a LEFT JOIN branches b ON a.branch_id = b.branch_id
"""

ANTI_JOIN_SQL = """
SELECT * FROM transactions t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
"""

COUNT_DISTINCT_SQL = """
SELECT upper(trim(channel, ' ')) AS channel, count(DISTINCT account_id) AS distinct_accounts,
       count(DISTINCT merchant) AS distinct_merchants FROM transactions GROUP BY 1
"""

LIMIT_PREVIEW_SQL = "SELECT * FROM accounts ORDER BY account_id LIMIT 20"

UNION_ALL_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'transactions', count(*) FROM transactions
"""

MASK_SSN_SQL = "SELECT customer_id, 'XXX-XX-' || right(ssn, 4) AS ssn_masked FROM customers"
MASK_PHONE_SQL = "SELECT customer_id, '(***) ***-' || right(phone, 4) AS phone_masked FROM customers"
MASK_ACCOUNT_SQL = "SELECT account_id, '********' || right(account_number, 4) AS account_number_masked FROM accounts"
MASK_ADDRESS_SQL = "SELECT customer_id, regexp_replace(address, '^[0-9]+\\s+', '') AS address_masked FROM customers"
MASK_EMAIL_SQL = f"""
SELECT customer_id, left(email, 2) || '***@' || email_domain AS email_masked FROM ({silver.CLEAN_CUSTOMERS_SQL})
"""

STAGING_VIEW_SQL = """
SELECT transaction_id, amount, 'core_banking' AS origin,
       CAST(CAST(amount AS DECIMAL(18,2)) * CAST(0.99 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS net_amount
FROM transactions
"""
