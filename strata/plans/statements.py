"""Month-end reports: account statements, and what late and corrected transactions changed after a close.

Both sum the fact up per account and month before anything is joined, so the
rows that meet accounts and branches are few whatever the fact holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_event_time, year_month
from strata.functions.money import MONEY, cents, money_sum, money_sum_where
from strata.operators.joins import lookup_join
from strata.plans import silver
from strata.plans.gold import account_regions
from strata.plans.reports import transaction_dedup_latest
from strata.session import ensure_utc
from strata.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = "2023-01", "2024-12"


def monthly_account_statements(accounts: DataFrame, transactions: DataFrame, first_month: str = FIRST_MONTH,
                               last_month: str = LAST_MONTH) -> DataFrame:
    """Opening balance, money in and out and closing balance of every account and month, quiet months included.

    ``accounts.balance`` is the balance at the end of ``last_month``; earlier
    balances follow by taking back what later months moved.  An account starts
    with its first month with a transaction.
    """
    month = F.trunc(parse_event_time("transaction_date"), "month")
    first, last = (F.lit(f"{m}-01").cast("date") for m in (first_month, last_month))
    active = (transaction_dedup_latest(transactions).withColumn("month", month)
              .where(F.col("account_id").isNotNull() & F.col("month").between(first, last))
              .groupBy(F.col("account_id").alias("__account"), "month")
              .agg(money_sum_where(F.col("amount") > 0, "amount").alias("inflow"),
                   F.abs(money_sum_where(F.col("amount") < 0, "amount")).cast(MONEY).alias("outflow"),
                   F.count(F.lit(1)).alias("txn_count")))
    in_time = Window.partitionBy("__account").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_time), F.add_months(last, 1))
    # an active month stands for itself and the quiet months after it
    months = F.sequence("month", F.add_months("following", -1), F.expr("INTERVAL 1 MONTH"))
    filled = (active.withColumn("following", following)
              .select("__account", "inflow", "outflow", "txn_count", F.posexplode(months).alias("quiet", "month")))
    zero = F.lit(0).cast(MONEY)
    filled = filled.withColumns({c: F.when(F.col("quiet") == 0, F.col(c)).otherwise(zero if c != "txn_count" else F.lit(0))
                                 for c in ("inflow", "outflow", "txn_count")})
    later = Window.partitionBy("__account").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    moved_later = F.coalesce(F.sum(F.col("inflow") - F.col("outflow")).over(later), zero)
    known = accounts.select("account_id", cents("balance").alias("balance"))
    joined = filled.withColumn("moved_later", moved_later).join(known, F.col("__account") == F.col("account_id"))
    closing = (F.col("balance") - F.col("moved_later")).cast(MONEY)
    return joined.select("account_id", F.date_format("month", "yyyy-MM").alias("month"),
                         (closing - F.col("inflow") + F.col("outflow")).cast(MONEY).alias("opening_balance"),
                         "inflow", "outflow", "txn_count", closing.alias("closing_balance"))


def month_close_restatement(accounts: DataFrame, branches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Figures per month and region as known when the month closed, and as known today.

    Each version of a transaction holds from its arrival until the next one of
    the same id.  A version counts in the report of its own month if it held at
    that month's close, and in the final figures if none followed, so one pass
    serves every close.
    """
    at = parse_event_time("transaction_date")
    by_id = Window.partitionBy("transaction_id").orderBy("received_at")
    versions = (transactions.where("transaction_id IS NOT NULL")
                .select("account_id", "amount", "received_at", "transaction_id", at.alias("event_time"))
                .withColumn("replaced_at", F.lead("received_at").over(by_id)))
    close = F.add_months(F.trunc("event_time", "month"), 1).cast("timestamp")
    final = F.col("replaced_at").isNull()
    reported = (F.col("received_at") < close) & (final | (F.col("replaced_at") >= close))
    # of equal copies only the last one holds for any time
    known = (versions.where(F.col("event_time").isNotNull() & (final | (F.col("replaced_at") > F.col("received_at"))))
             .withColumns({"reported": reported, "final": final}).where("reported OR final"))
    per_account = known.groupBy("account_id", year_month("event_time").alias("month")).agg(
        F.count_if("reported").alias("reported_count"), money_sum_where(F.col("reported"), "amount").alias("reported_net"),
        F.count_if("final").alias("final_count"), money_sum_where(F.col("final"), "amount").alias("final_net"))
    return (lookup_join(per_account, account_regions(accounts, branches), "account_id", "__account")
            .groupBy("month", "branch_region")
            .agg(F.sum("reported_count").alias("reported_count"), money_sum("reported_net").alias("reported_net"),
                 F.sum("final_count").alias("final_count"), money_sum("final_net").alias("final_net"))
            .withColumn("restatement", (F.col("final_net") - F.col("reported_net")).cast(MONEY)))


def monthly_account_statements_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return monthly_account_statements(read_table(spark, base, "accounts"), read_table(spark, base, "transactions"))


def month_close_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return month_close_restatement(read_table(spark, base, "accounts"),
                                   silver.clean_branches(read_table(spark, base, "branches")),
                                   read_table(spark, base, "transactions"))


# ---- reference SQL (DuckDB dialect) ----------------------------------------

_EVENT_TIME = "try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S'])"

MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH l AS (SELECT *, {_EVENT_TIME} AS ev FROM transactions WHERE transaction_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1),
t AS (SELECT account_id, date_trunc('month', ev) AS m, count(*) AS n,
             coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount > 0), 0) AS money_in,
             coalesce(-sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount < 0), 0) AS money_out
      FROM l WHERE ev >= TIMESTAMP '2023-01-01' AND ev < TIMESTAMP '2025-01-01' GROUP BY 1, 2),
c AS (SELECT account_id, unnest(generate_series(min(m), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m FROM t GROUP BY 1),
f AS (SELECT c.account_id, c.m, coalesce(n, 0) AS n, coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out
      FROM c LEFT JOIN t ON c.account_id = t.account_id AND c.m = t.m),
b AS (SELECT f.*, CAST(a.balance AS DECIMAL(18,2)) - coalesce(sum(money_in - money_out) OVER (
               PARTITION BY f.account_id ORDER BY m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS closing
      FROM f JOIN accounts a ON f.account_id = a.account_id)
SELECT account_id, strftime(m, '%Y-%m') AS month, closing - money_in + money_out AS opening_balance,
       money_in AS inflow, money_out AS outflow, n AS txn_count, closing AS closing_balance
FROM b
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, received_at, account_id, amount, {_EVENT_TIME} AS ev FROM transactions
           WHERE transaction_id IS NOT NULL),
closes AS (SELECT DISTINCT date_trunc('month', ev) AS m FROM t WHERE ev IS NOT NULL),
r AS (SELECT closes.m, t.* FROM closes JOIN t ON t.received_at < CAST(closes.m + INTERVAL 1 MONTH AS TIMESTAMPTZ)
      QUALIFY row_number() OVER (PARTITION BY closes.m, transaction_id ORDER BY received_at DESC) = 1),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1),
u AS (SELECT m, account_id, amount, 1 AS reported FROM r WHERE date_trunc('month', ev) = m
      UNION ALL SELECT date_trunc('month', ev), account_id, amount, 0 FROM f WHERE ev IS NOT NULL),
g AS (SELECT strftime(m, '%Y-%m') AS month, upper(trim(b.region, ' ')) AS branch_region, reported,
             CAST(amount AS DECIMAL(18,2)) AS amount
      FROM u LEFT JOIN accounts a ON u.account_id = a.account_id LEFT JOIN branches b ON a.branch_id = b.branch_id)
SELECT month, branch_region, sum(reported) AS reported_count,
       coalesce(sum(amount) FILTER (WHERE reported = 1), 0) AS reported_net, sum(1 - reported) AS final_count,
       coalesce(sum(amount) FILTER (WHERE reported = 0), 0) AS final_net,
       coalesce(sum(amount) FILTER (WHERE reported = 0), 0) - coalesce(sum(amount) FILTER (WHERE reported = 1), 0) AS restatement
FROM g GROUP BY 1, 2
"""
