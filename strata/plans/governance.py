"""Access control as data transformations, and warehouse-usage monitoring.

Row filters and column masks here transform data for a principal or role;
they are not an access boundary for anyone who can read the files.  The
warehouse reports read a statement log table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.functions.masking import mask_email, mask_ssn
from strata.functions.money import half_up_quotient_sql
from strata.functions.text import clean_upper
from strata.operators.ranking import top_k
from strata.operators.joins import lookup_join
from strata.plans import gold, silver
from strata.session import ensure_utc
from strata.sources.tables import read_table

ROLES = ("admin", "auditor", "analyst", "teller")
# What each role sees of the SSN and the email: clear, masked or hidden.
ROLE_POLICY = {
    "admin": ("clear", "clear"),
    "auditor": ("clear", "masked"),
    "analyst": ("masked", "masked"),
    "teller": ("hidden", "hidden"),
}
SERVICE_PRINCIPAL = "etl-service@bank.example"
FAILURE_ALERT_RATE = 0.15


def visible_rows(counts: DataFrame, grants: DataFrame, region_col: str = "branch_region") -> DataFrame:
    """Fact rows each principal may see, per (principal, region), from partial ``row_count`` values per region.

    A grant with a NULL region sees every row; otherwise the grant's region
    must equal the row's region ignoring case and surrounding spaces.  The
    fact is aggregated per region first, so the join with the (small) grant
    table works on one row per region instead of every fact row.
    """
    per_region = counts.groupBy(region_col).agg(F.sum("row_count").alias("__rows"))
    g = grants.select("principal", clean_upper("region").alias("__grant_region")).distinct()
    everything = g.filter(F.col("__grant_region").isNull()).select("principal").distinct()
    scoped = g.filter(F.col("__grant_region").isNotNull())
    by_scope = per_region.join(F.broadcast(scoped),
                               clean_upper(region_col) == F.col("__grant_region"), "inner") \
        .select("principal", region_col, "__rows")
    # every region for each all-region principal: regions x principals is the
    # size of the result itself, and both sides are already aggregated
    by_all = per_region.crossJoin(F.broadcast(everything)).select("principal", region_col, "__rows")
    # a principal holding both kinds of grant is counted once per region
    return (by_scope.unionByName(by_all).distinct()
            .select("principal", region_col, F.col("__rows").alias("visible_rows")))


def role_view(customers: DataFrame, roles=ROLES) -> DataFrame:
    """SSN and email as each role is shown them; stored data is unchanged."""
    shown = []
    for role in roles:
        ssn_rule, email_rule = ROLE_POLICY[role]
        ssn = {"clear": F.col("ssn"), "masked": mask_ssn("ssn"),
               "hidden": F.lit(None).cast("string")}[ssn_rule]
        email = {"clear": F.col("email"), "masked": mask_email("email"),
                 "hidden": F.lit(None).cast("string")}[email_rule]
        shown.append(F.struct(F.lit(role).alias("role"), ssn.alias("ssn_shown"), email.alias("email_shown")))
    return (customers.select("customer_id", F.explode(F.array(*shown)).alias("v"))
            .select("v.role", "customer_id", "v.ssn_shown", "v.email_shown"))


def phone_digits_function(spark: SparkSession, name: str = "phone_digits") -> str:
    """Register a vectorised Python function: ten phone digits or NULL."""
    @pandas_udf(T.StringType())
    def phone_digits(phones: pd.Series) -> pd.Series:
        digits = phones.str.replace(r"[^0-9]", "", regex=True)
        return digits.where(digits.str.len() == 10)

    spark.udf.register(name, phone_digits)
    return name


def daily_failure_rate(log: DataFrame) -> DataFrame:
    """Daily share of failed statements among finished or failed ones, with an alert flag."""
    counted = log.filter(F.col("status").isin("FINISHED", "FAILED"))
    daily = counted.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("status") == "FAILED").alias("failed"))
    rate = F.expr(half_up_quotient_sql("failed * 10000", "statements")).cast("double") / 10000
    return daily.select("day", "statements", "failed", rate.alias("failure_rate"),
                        (F.col("failed") / F.col("statements") > F.lit(FAILURE_ALERT_RATE))
                        .alias("triggered"))


def latest_failures(log: DataFrame, principal: str, k: int = 20) -> DataFrame:
    """The ``k`` latest failed statements of one principal."""
    failed = log.filter((F.col("executed_by") == principal) & (F.col("status") == "FAILED"))
    head = top_k(failed, [F.desc("start_time"), F.desc("statement_id")], k)
    return head.select(F.col("position").cast("int"), "statement_id", "start_time",
                       "statement_text", "error_message", "total_duration_ms")


def principal_usage(log: DataFrame) -> DataFrame:
    """Statements, failures, cancellations and run time per principal."""
    return log.groupBy("executed_by").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "CANCELED").alias("canceled"),
        F.coalesce(F.sum("total_duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.max("total_duration_ms").alias("max_duration_ms"),
        F.max("start_time").alias("last_start"))


# ---- jobs over a feed folder -------------------------------------------------

def row_filter_job(spark: SparkSession, base: str) -> DataFrame:
    t = silver.silver_tables(spark, base)
    per_account = t["transactions"].groupBy("account_id").agg(F.count(F.lit(1)).alias("row_count"))
    counts = lookup_join(per_account, gold.account_regions(t["accounts"], t["branches"]), "account_id", "__account")
    return visible_rows(counts, read_table(spark, base, "access_grants"))


def column_mask_job(spark: SparkSession, base: str) -> DataFrame:
    return role_view(silver.clean_customers_job(spark, base))


def python_udf_job(spark: SparkSession, base: str) -> DataFrame:
    name = phone_digits_function(spark)
    read_table(spark, base, "customers").createOrReplaceTempView("strata_customers_phone")
    return spark.sql(f"SELECT customer_id, phone, {name}(phone) AS phone_digits "
                     "FROM strata_customers_phone")


def threshold_alert_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return daily_failure_rate(read_table(spark, base, "statement_log"))


def query_log_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_failures(read_table(spark, base, "statement_log"), SERVICE_PRINCIPAL)


def principal_usage_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return principal_usage(read_table(spark, base, "statement_log"))


# ---- reference SQL (DuckDB dialect) ----------------------------------------

ROW_FILTER_SQL = f"""
WITH e AS ({gold.ENRICHED_SQL}),
g AS (SELECT DISTINCT principal, upper(trim(region, ' ')) AS r FROM access_grants),
p AS (SELECT DISTINCT principal FROM g)
SELECT p.principal, e.branch_region, count(*) AS visible_rows
FROM e, p
WHERE EXISTS (SELECT 1 FROM g WHERE g.principal = p.principal
              AND (g.r IS NULL OR g.r = upper(trim(e.branch_region, ' '))))
GROUP BY ALL
"""

COLUMN_MASK_SQL = f"""
WITH c AS ({silver.CLEAN_CUSTOMERS_SQL})
SELECT 'admin' AS role, customer_id, ssn AS ssn_shown, email AS email_shown FROM c
UNION ALL SELECT 'auditor', customer_id, ssn, left(email, 2) || '***@' || email_domain FROM c
UNION ALL SELECT 'analyst', customer_id, 'XXX-XX-' || right(ssn, 4), left(email, 2) || '***@' || email_domain FROM c
UNION ALL SELECT 'teller', customer_id, NULL, NULL FROM c
"""

PYTHON_UDF_SQL = """
SELECT customer_id, phone,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
            THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits
FROM customers
"""

THRESHOLD_ALERT_SQL = """
SELECT CAST(start_time AS DATE) AS day, count(*) AS statements,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST((count(*) FILTER (WHERE status = 'FAILED') * 20000 + count(*)) // (count(*) * 2) AS DOUBLE) / 10000 AS failure_rate,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) > 0.15 AS triggered
FROM statement_log WHERE status IN ('FINISHED', 'FAILED') GROUP BY 1
"""

QUERY_LOG_FAILURES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, statement_id DESC) AS INTEGER) AS position,
       statement_id, start_time, statement_text, error_message, total_duration_ms
FROM statement_log WHERE executed_by = 'etl-service@bank.example' AND status = 'FAILED'
ORDER BY start_time DESC, statement_id DESC LIMIT 20
"""

PRINCIPAL_USAGE_SUMMARY_SQL = """
SELECT executed_by, count(*) AS statements, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'CANCELED') AS canceled,
       CAST(coalesce(sum(total_duration_ms), 0) AS BIGINT) AS total_duration_ms,
       max(total_duration_ms) AS max_duration_ms, max(start_time) AS last_start
FROM statement_log GROUP BY executed_by
"""
