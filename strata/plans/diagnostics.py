"""The troubleshooting suite over the banking layers.

Inventory, layer parity, freshness, NULL keys, orphans, PII leaks, merchant
hygiene, file health and load history.  Each check is a small aggregate job;
the suite never collects table rows to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.masking import EMAIL_INFIX, PHONE_PREFIX, SSN_PREFIX
from strata.operators import audits
from strata.operators.joins import lookup_join
from strata.operators.quality import keep_passing
from strata.plans import gold, silver
from strata.plans.expectations import ENTITIES, SILVER_RULES
from strata.session import ensure_utc
from strata.sources.tables import read_table, table_path

# Columns whose NULL or blank values the audit counts, per raw entity.
NULL_AUDIT_COLUMNS = {
    "customers": ["customer_id", "email", "ssn"],
    "accounts": ["account_id", "customer_id", "balance"],
    "transactions": ["transaction_id", "account_id", "amount"],
}

# Foreign keys of the star schema: (label, child, fk, parent, pk).
STAR_RELATIONSHIPS = [
    ("transactions.account_id -> accounts", "transactions", "account_id", "accounts", "account_id"),
    ("accounts.customer_id -> customers", "accounts", "customer_id", "customers", "customer_id"),
    ("accounts.branch_id -> branches", "accounts", "branch_id", "branches", "branch_id"),
]


def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {e: read_table(spark, base, e) for e in ENTITIES}


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audits.union_all([audits.null_counts(tables[e], e, cols)
                             for e, cols in NULL_AUDIT_COLUMNS.items()])


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audits.union_all([
        audits.orphan_count(tables[child], fk, tables[parent], pk, label)
        for label, child, fk, parent, pk in STAR_RELATIONSHIPS])


def pii_leak_audit(secure_view: DataFrame) -> DataFrame:
    """Masked-shape check of the secure view; reports and never fails."""
    return audits.masked_shape_violations(secure_view, {
        "unmasked_ssn": ("ssn", F.col("ssn").startswith(SSN_PREFIX)),
        "unmasked_email": ("email", F.col("email").contains(EMAIL_INFIX)),
        "unmasked_phone": ("phone", F.col("phone").startswith(PHONE_PREFIX)),
    })


def string_hygiene_audit(transactions: DataFrame) -> DataFrame:
    """Merchant text hygiene before and after cleaning."""
    raw = audits.text_hygiene(transactions, "merchant", "raw")
    clean = audits.text_hygiene(silver.clean_transactions(transactions), "merchant", "clean")
    return raw.unionByName(clean)


def row_count_parity(raw: dict[str, DataFrame], as_of=silver.AS_OF) -> DataFrame:
    """Counts per entity across bronze, silver (drop rules applied) and gold."""
    cleaned = {
        "customers": silver.clean_customers(raw["customers"], as_of),
        "accounts": silver.clean_accounts(raw["accounts"], as_of),
        "branches": silver.clean_branches(raw["branches"]),
        "transactions": silver.clean_transactions(raw["transactions"]),
    }
    kept = {e: keep_passing(cleaned[e], SILVER_RULES[e]) for e in ENTITIES}
    # the star join gives a transaction one row per match of its account, so accounts are counted, not joined rows
    per_account = kept["transactions"].groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    matches = (gold.account_dimension(kept["accounts"], kept["customers"], kept["branches"])
               .groupBy("__account_key").agg(F.count(F.lit(1)).alias("matches")))
    joined = (lookup_join(per_account, matches, "account_id", "__account_key")
              .agg(F.coalesce(F.sum(F.col("rows") * F.coalesce("matches", F.lit(1))), F.lit(0)).alias("n")))
    gold_counts = {"customers": gold.customers_secure(kept["customers"]).agg(F.count(F.lit(1)).alias("n")),
                   "transactions": joined}
    frames = []
    for e in ENTITIES:
        frames.append(raw[e].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(e).alias("entity"), F.lit("bronze").alias("layer"), "n"))
        frames.append(kept[e].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(e).alias("entity"), F.lit("silver").alias("layer"), "n"))
        if e in gold_counts:
            frames.append(gold_counts[e].select(F.lit(e).alias("entity"), F.lit("gold").alias("layer"), "n"))
    tagged = audits.union_all(frames)
    wide = tagged.groupBy("entity").pivot("layer", ["bronze", "silver", "gold"]).agg(F.first("n"))
    b, s, g = F.col("bronze"), F.col("silver"), F.col("gold")
    status = (F.when(b != s, F.lit("BRONZE_SILVER_MISMATCH"))
              .when(g.isNotNull() & (g != s), F.lit("SILVER_GOLD_MISMATCH"))
              .when(g == s, F.lit("OK")).otherwise(F.lit("CHECK_MANUALLY")))
    return wide.select("entity", b.cast("bigint").alias("bronze_count"),
                       s.cast("bigint").alias("silver_count"),
                       g.cast("bigint").alias("gold_count"), status.alias("status"))


def register_feed_catalog(spark: SparkSession, base: str, names, database: str | None = None) -> str:
    """Register the stored feed tables as catalog tables of a fresh database."""
    database = database or f"strata_feed_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet "
                  f"LOCATION '{table_path(base, name)}'")
    return database


def column_statistics(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Store optimizer statistics for a catalog table and return its column profile."""
    spark.sql(f"ANALYZE TABLE {qualified_table} COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {qualified_table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return audits.column_profile(spark.table(qualified_table))


# ---- jobs over a feed folder -------------------------------------------------

def null_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return null_audit(raw_tables(spark, base))


def orphan_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return orphan_audit(raw_tables(spark, base))


def pii_leak_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return pii_leak_audit(gold.customers_secure_view_job(spark, base))


def string_hygiene_audit_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return string_hygiene_audit(read_table(spark, base, "transactions"))


def row_count_parity_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return row_count_parity(raw_tables(spark, base))


def table_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    database = register_feed_catalog(spark, base, ENTITIES)
    return audits.table_inventory(spark, list(ENTITIES) + ["loans"], database)


def column_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    database = register_feed_catalog(spark, base, ["transactions"])
    return column_statistics(spark, f"{database}.transactions")


# ---- reference SQL (DuckDB dialect) ----------------------------------------

NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR trim({c}, ' ') = ''" if c in ("email", "ssn") else "")
    + f") AS null_count, count(*) AS total_rows FROM {e}"
    for e, cols in NULL_AUDIT_COLUMNS.items() for c in cols)

ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS relationship, count(*) AS orphan_count FROM {child} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"
    for label, child, fk, parent, pk in STAR_RELATIONSHIPS)

PII_LEAK_AUDIT_SQL = f"""
WITH v AS ({gold.CUSTOMERS_SECURE_VIEW_SQL})
SELECT count(*) FILTER (WHERE ssn IS NOT NULL AND NOT starts_with(ssn, 'XXX-XX-')) AS unmasked_ssn,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT contains(email, '***@')) AS unmasked_email,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT starts_with(phone, '(***) ***-')) AS unmasked_phone,
       count(*) AS total_rows_checked
FROM v
"""

_HYGIENE = """
SELECT '{stage}' AS stage,
       count(*) FILTER (WHERE m IS NOT NULL AND trim(m, ' ') <> m) AS untrimmed,
       count(*) FILTER (WHERE m IS NOT NULL AND trim(m, ' ') = '') AS empty,
       count(*) FILTER (WHERE m IS NULL) AS null_count,
       count(DISTINCT m) AS distinct_values, count(*) AS total_rows
FROM ({src})
"""

STRING_HYGIENE_AUDIT_SQL = (
    _HYGIENE.format(stage="raw", src="SELECT merchant AS m FROM transactions")
    + " UNION ALL "
    + _HYGIENE.format(stage="clean", src=f"SELECT merchant AS m FROM ({silver.CLEAN_TRANSACTIONS_SQL})"))

TABLE_INVENTORY_SQL = """
SELECT 'customers' AS table_name, 'OK' AS status, count(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', 'OK', count(*) FROM accounts
UNION ALL SELECT 'branches', 'OK', count(*) FROM branches
UNION ALL SELECT 'transactions', 'OK', count(*) FROM transactions
UNION ALL SELECT 'loans', 'MISSING', CAST(NULL AS BIGINT)
"""

ROW_COUNT_PARITY_SQL = """
WITH c AS (
  SELECT 'customers' AS entity, (SELECT count(*) FROM customers) AS b,
         (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) AS s,
         (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) AS g
  UNION ALL
  SELECT 'accounts', (SELECT count(*) FROM accounts),
         (SELECT count(*) FROM accounts WHERE account_id IS NOT NULL AND customer_id IS NOT NULL), NULL
  UNION ALL
  SELECT 'branches', (SELECT count(*) FROM branches),
         (SELECT count(*) FROM branches WHERE branch_id IS NOT NULL), NULL
  UNION ALL
  SELECT 'transactions', (SELECT count(*) FROM transactions),
         (SELECT count(*) FROM transactions WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL),
         (SELECT count(*) FROM transactions t
          LEFT JOIN (SELECT * FROM accounts WHERE account_id IS NOT NULL AND customer_id IS NOT NULL) a
            ON t.account_id = a.account_id
          LEFT JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) cu ON a.customer_id = cu.customer_id
          LEFT JOIN (SELECT * FROM branches WHERE branch_id IS NOT NULL) br ON a.branch_id = br.branch_id
          WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL))
SELECT entity, b AS bronze_count, s AS silver_count, g AS gold_count,
       CASE WHEN b <> s THEN 'BRONZE_SILVER_MISMATCH'
            WHEN g IS NOT NULL AND g <> s THEN 'SILVER_GOLD_MISMATCH'
            WHEN g = s THEN 'OK' ELSE 'CHECK_MANUALLY' END AS status
FROM c
"""
