"""Reports over the gold fact and the cleaned entities.

Rankings, trend marts, per-entity scorecards and feed-quality reports.  All of
them aggregate before they join or rank, so that at most one shuffle of the
large fact is needed and rankings only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_event_time
from strata.functions.money import MONEY, cents, half_up_quotient_sql, money_avg, money_sum, money_sum_where
from strata.functions.text import clean_upper
from strata.operators.joins import lookup_join
from strata.operators.layout import tasks_for
from strata.operators.ranking import global_position, top_k
from strata.plans import gold, silver
from strata.session import ensure_utc
from strata.sources.tables import read_table

#: Whole transactions that one task of the duplicate audit tells apart in memory.
AUDITED_ROWS_PER_TASK = 250_000


def regional_volume(summary: DataFrame) -> DataFrame:
    """Regions by transaction count, busiest first.

    The input is the regional mart: one row per region, so the single
    ordered window below sees only a handful of aggregated rows.
    """
    w = Window.orderBy(F.desc("total_transactions"), F.asc("branch_region"))
    return summary.select(F.row_number().over(w).cast("int").alias("position"),
                          "branch_region", "total_transactions", "net_flow")


def outreach_list(alerts: DataFrame) -> DataFrame:
    """Accounts with a non-active flag: never used first, then longest idle."""
    kept = alerts.filter(F.col("activity_flag").isin("NEVER_USED", "DORMANT", "AT_RISK"))
    ranked = global_position(
        kept.select("account_id", "customer_name", "activity_flag", "days_since_last_txn", "balance"),
        [F.col("days_since_last_txn").desc_nulls_first(), F.asc("account_id")])
    return ranked.select("position", "account_id", "customer_name", "activity_flag",
                         "days_since_last_txn", "balance")


def top_customers(clv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime inflow."""
    head = top_k(clv, [F.desc("total_inflow"), F.asc("customer_id")], k)
    return head.select(F.col("position").cast("int"), "customer_id", "customer_name",
                       "total_inflow", "total_transactions")


def merchant_rank(transactions: DataFrame, regions: DataFrame) -> DataFrame:
    """Merchants ranked by debit spend within each region and month; ``regions`` as ``account_regions`` gives them."""
    per_account = (transactions.filter(~F.col("is_credit") & F.col("amount").isNotNull() & F.col("account_id").isNotNull()
                                       & F.col("txn_year_month").isNotNull())
                   .groupBy("account_id", "txn_year_month", "merchant").agg(F.sum(cents("amount")).alias("total")))
    spend = (lookup_join(per_account, regions.filter(F.col("branch_region").isNotNull()), "account_id", "__account", "inner")
             .groupBy("branch_region", "txn_year_month", "merchant")
             .agg(F.abs(F.sum("total")).cast(MONEY).alias("spend")))
    group = Window.partitionBy("branch_region", "txn_year_month")
    return spend.select(
        "branch_region", "txn_year_month", "merchant", "spend",
        F.rank().over(group.orderBy(F.desc("spend"))).cast("int").alias("spend_rank"),
        F.row_number().over(group.orderBy(F.desc("spend"), F.asc("merchant"))).cast("int")
        .alias("row_num"))


def category_summary(accounts: DataFrame) -> DataFrame:
    """Count, average and maximum balance per account product category."""
    return (accounts.groupBy(clean_upper("account_type").alias("category"))
            .agg(F.count(F.lit(1)).alias("account_count"),
                 money_avg("balance").cast("double").alias("avg_balance"),
                 F.max("balance").alias("max_balance")))


def monthly_flow_by_region(activity: DataFrame) -> DataFrame:
    """Monthly count, credits, debits and net flow per region, from account totals by month."""
    return (activity.filter(F.col("branch_region").isNotNull() & F.col("txn_year_month").isNotNull())
            .groupBy("branch_region", "txn_year_month")
            .agg(F.sum("txn_count").alias("txn_count"),
                 money_sum("credits").alias("total_credits"),
                 money_sum("debits").alias("total_debits"),
                 money_sum("net").alias("net_flow")))


def merchant_spend_summary(transactions: DataFrame) -> DataFrame:
    """Per cleaned merchant: count, distinct accounts and debit spend."""
    return (transactions.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct("account_id").alias("distinct_accounts"),
                 F.abs(money_sum_where(~F.col("is_credit"), "amount")).alias("debit_spend")))


def approx_distinct_by_region(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and accounts per region."""
    return (enriched.filter(F.col("branch_region").isNotNull())
            .groupBy("branch_region")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
                 F.approx_count_distinct("account_id", rsd).alias("accounts_est")))


def approx_amount_percentiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per cleaned channel.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group
    and merges partial sketches, so a huge channel costs bounded memory.
    The relative rank error is at most 1/accuracy.
    """
    rows = transactions.filter(F.col("amount").isNotNull())
    agg = (rows.groupBy(clean_upper("channel").alias("channel"))
           .agg(F.count("amount").alias("txn_count"),
                F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("__p")))
    return agg.select("channel", "txn_count", F.col("__p")[0].alias("p50"),
                      F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99"))


def customer_360(customers: DataFrame, accounts: DataFrame, activity: DataFrame,
                 loan_payments: DataFrame) -> DataFrame:
    """One profile row per customer: accounts, balances, activity and loan payments."""
    acc = (accounts.filter(F.col("customer_id").isNotNull())
           .groupBy(F.col("customer_id").alias("__acc_customer"))
           .agg(F.count(F.lit(1)).alias("account_count"),
                F.count_if(F.col("is_active")).alias("active_accounts"),
                money_sum("balance").alias("total_balance")))
    txn = (activity.filter(F.col("customer_id").isNotNull())
           .groupBy(F.col("customer_id").alias("__txn_customer"))
           .agg(F.sum("txn_count").alias("txn_count"), F.max("last_date").alias("last_txn_date")))
    loans = (loan_payments.filter(F.col("status") == "POSTED")
             .groupBy(F.col("customer_id").alias("__loan_customer"))
             .agg(money_sum("amount").alias("loans_paid")))
    # every side holds at most one row per customer, so these joins cannot skew
    base = customers.select("customer_id", "full_name")
    out = base.join(acc, F.col("customer_id") == F.col("__acc_customer"), "left")
    out = out.join(txn, F.col("customer_id") == F.col("__txn_customer"), "left")
    out = out.join(loans, F.col("customer_id") == F.col("__loan_customer"), "left")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "customer_id", "full_name",
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
        F.coalesce("total_balance", zero).alias("total_balance"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        "last_txn_date",
        F.coalesce("loans_paid", zero).alias("loans_paid"))


def branch_performance(branches: DataFrame, accounts: DataFrame, activity: DataFrame,
                       alerts: DataFrame) -> DataFrame:
    """Per-branch scorecard: accounts, balances, volume, net flow, dormant accounts."""
    acc = (accounts.filter(F.col("branch_id").isNotNull())
           .groupBy(F.col("branch_id").alias("__acc_branch"))
           .agg(F.count(F.lit(1)).alias("account_count"),
                money_sum("balance").alias("total_balance")))
    txn = (activity.filter(F.col("branch_id").isNotNull())
           .groupBy(F.col("branch_id").alias("__txn_branch"))
           .agg(F.sum("txn_count").alias("txn_count"), money_sum("net").alias("net_flow")))
    idle = alerts.filter(F.col("activity_flag").isin("DORMANT", "NEVER_USED")).select(
        F.col("account_id").alias("__idle_account"))
    acc_branch = accounts.select(F.col("account_id").alias("__ab_account"),
                                 F.col("branch_id").alias("__ab_branch"))
    dormant = (idle.join(acc_branch, F.col("__idle_account") == F.col("__ab_account"))
               .groupBy(F.col("__ab_branch").alias("__dormant_branch"))
               .agg(F.count(F.lit(1)).alias("dormant_accounts")))
    base = branches.select("branch_id", "branch_name", "region")
    out = base.join(acc, F.col("branch_id") == F.col("__acc_branch"), "left")
    out = out.join(txn, F.col("branch_id") == F.col("__txn_branch"), "left")
    out = out.join(dormant, F.col("branch_id") == F.col("__dormant_branch"), "left")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "branch_id", "branch_name", "region",
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("total_balance", zero).alias("total_balance"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("net_flow", zero).alias("net_flow"),
        F.coalesce("dormant_accounts", F.lit(0)).cast("bigint").alias("dormant_accounts"))


def inventory_status(part: DataFrame, lineitem: DataFrame, window_days: int = 30) -> DataFrame:
    """Restock status per product from stock and recent sales, totalled by category and status.

    The window end is the latest ship date, found by a global ``max``; it
    enters the plan as a scalar subquery, not a driver round-trip.
    """
    latest = lineitem.agg(F.max("l_shipdate").alias("__latest"))
    recent = (lineitem.crossJoin(F.broadcast(latest))
              .filter((F.col("l_shipdate") > F.col("__latest") - F.expr(f"INTERVAL {window_days} DAYS"))
                      & (F.col("l_shipdate") <= F.col("__latest")))
              .groupBy(F.col("l_partkey").alias("__sales_part"))
              .agg(F.sum("l_quantity").alias("sales")))
    products = part.select(F.col("p_partkey"), F.col("p_type").alias("category"),
                           F.col("p_size").alias("stock"))
    joined = products.join(recent, F.col("p_partkey") == F.col("__sales_part"), "inner")
    status = (F.when((F.col("stock") < 10) & (F.col("sales") > 100), F.lit("HIGH_PRIORITY_RESTOCK"))
              .when(F.col("stock") < 50, F.lit("LOW_STOCK")).otherwise(F.lit("NORMAL")))
    return (joined.withColumn("status", status)
            .groupBy("category", "status")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("stock").cast("bigint").alias("total_stock"),
                 F.sum("sales").alias("total_sales")))


def channel_mix_by_region(activity: DataFrame) -> DataFrame:
    """Share of each cleaned channel in a region's transactions (NULL channel its own group).

    Takes account totals by channel.  The region total is a window over one
    row per region and channel.
    """
    counts = (activity.filter(F.col("branch_region").isNotNull())
              .groupBy("branch_region", "channel").agg(F.sum("txn_count").alias("txn_count")))
    total = F.sum("txn_count").over(Window.partitionBy("branch_region"))
    with_total = counts.withColumn("__total", total)
    pct = F.expr(half_up_quotient_sql("txn_count * 10000", "__total")).cast("double") / 100
    return with_total.select("branch_region", "channel", "txn_count", pct.alias("share_pct"))


def status_activity_mismatch(alerts: DataFrame) -> DataFrame:
    """Accounts whose stored status is ACTIVE but that are dormant or were never used."""
    return alerts.filter((F.col("status") == "ACTIVE")
                         & F.col("activity_flag").isin("DORMANT", "NEVER_USED")).select(
        "account_id", "customer_id", "customer_name", "status", "activity_flag",
        "days_since_last_txn", "balance")


# ---- feed-quality reports on raw transactions -------------------------------

def transaction_dedup_latest(transactions: DataFrame) -> DataFrame:
    """One current row per transaction id: the latest delivery wins.

    ``max_by`` over a struct is a partial aggregate, so copies collapse on
    the map side before the shuffle.
    """
    cols = transactions.columns
    latest = (transactions.filter(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.max_by(F.struct(*cols), F.col("received_at")).alias("__row")))
    return latest.select("__row.*")


def late_arrival_report(transactions: DataFrame) -> DataFrame:
    """Per arrival day: rows received, unparsed event times, late rows, worst delay."""
    event = parse_event_time("transaction_date")
    delay_s = F.unix_micros("received_at") - F.unix_micros(event)
    rows = transactions.select(F.to_date("received_at").alias("arrival_date"),
                               event.alias("__event"), delay_s.alias("__delay_us"))
    agg = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("__event").isNull()).alias("unparsed"),
        F.count_if(F.col("__delay_us") > F.lit(24 * 3600 * 1_000_000)).alias("late_rows"),
        F.max("__delay_us").alias("__max_delay"))
    hundredths = F.expr(half_up_quotient_sql("`__max_delay` * 100", "3600000000"))
    return agg.select("arrival_date", "rows_received", "unparsed", "late_rows",
                      (hundredths.cast("double") / 100).alias("max_delay_hours"))


def duplicate_transaction_audit(transactions: DataFrame) -> DataFrame:
    """Counts of repeated deliveries and corrections in the feed."""
    cols = transactions.columns
    # all rows of an id meet in one task; rows without an id are spread over all tasks
    place = F.coalesce(F.col("transaction_id"), F.xxhash64(*cols)).alias("__place")
    per_id = (transactions.select(place, *cols).repartition(tasks_for(transactions, AUDITED_ROWS_PER_TASK), "__place")
              .groupBy("__place", *cols).agg(F.count(F.lit(1)).alias("__copies"))
              .groupBy("__place", "transaction_id")
              .agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions")))
    known = F.col("transaction_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("__rows"))), F.lit(0)).alias("null_ids"),
        F.count_if(known).alias("distinct_ids"),
        F.coalesce(F.sum(F.col("__rows") - F.col("__versions")), F.lit(0)).alias("exact_copy_rows"),
        F.count_if(known & (F.col("__versions") >= 2)).alias("corrected_ids"))


# ---- jobs over a feed folder -------------------------------------------------

def _alerts(spark: SparkSession, base: str) -> DataFrame:
    return gold.dormant_account_alerts_job(spark, base)


def regional_volume_job(spark: SparkSession, base: str) -> DataFrame:
    return regional_volume(gold.txn_summary_by_region_job(spark, base))


def outreach_list_job(spark: SparkSession, base: str) -> DataFrame:
    return outreach_list(_alerts(spark, base))


def top_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(gold.customer_lifetime_value_job(spark, base))


def window_rank_job(spark: SparkSession, base: str) -> DataFrame:
    t = silver.silver_tables(spark, base)
    return merchant_rank(t["transactions"], gold.account_regions(t["accounts"], t["branches"]))


def category_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return category_summary(read_table(spark, base, "accounts"))


def monthly_flow_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_flow_by_region(gold.activity_from_feed(spark, base, by=("txn_year_month",)))


def merchant_spend_summary_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return merchant_spend_summary(silver.clean_transactions(read_table(spark, base, "transactions")))


def approx_distinct_customers_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_by_region(gold.enriched_from_feed(spark, base))


def approx_amount_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_amount_percentiles(read_table(spark, base, "transactions"))


def customer_360_job(spark: SparkSession, base: str) -> DataFrame:
    t = silver.silver_tables(spark, base)
    activity = gold.account_activity(t["transactions"], t["accounts"], t["customers"], t["branches"])
    return customer_360(t["customers"], t["accounts"], activity,
                        read_table(spark, base, "loan_payments"))


def branch_performance_job(spark: SparkSession, base: str) -> DataFrame:
    t = silver.silver_tables(spark, base)
    activity = gold.account_activity(t["transactions"], t["accounts"], t["customers"], t["branches"])
    alerts = gold.dormant_account_alerts(t["accounts"], t["customers"], t["transactions"])
    return branch_performance(t["branches"], t["accounts"], activity, alerts)


def channel_mix_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_mix_by_region(gold.activity_from_feed(spark, base, by=("channel",)))


def status_activity_mismatch_job(spark: SparkSession, base: str) -> DataFrame:
    return status_activity_mismatch(_alerts(spark, base))


def inventory_status_job(spark: SparkSession, base: str) -> DataFrame:
    return inventory_status(read_table(spark, base, "part"), read_table(spark, base, "lineitem"))


def transaction_dedup_latest_job(spark: SparkSession, base: str) -> DataFrame:
    return transaction_dedup_latest(read_table(spark, base, "transactions"))


def late_arrival_report_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return late_arrival_report(read_table(spark, base, "transactions"))


def duplicate_transaction_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_transaction_audit(read_table(spark, base, "transactions"))


# ---- reference SQL (DuckDB dialect) ----------------------------------------

REGIONAL_VOLUME_SQL = f"""
WITH s AS ({gold.TXN_SUMMARY_BY_REGION_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_transactions DESC, branch_region) AS INTEGER) AS position,
       branch_region, total_transactions, net_flow FROM s
"""

OUTREACH_LIST_SQL = f"""
WITH d AS ({gold.DORMANT_ACCOUNT_ALERTS_SQL})
SELECT row_number() OVER (ORDER BY days_since_last_txn DESC NULLS FIRST, account_id) AS position,
       account_id, customer_name, activity_flag, days_since_last_txn, balance
FROM d WHERE activity_flag IN ('NEVER_USED', 'DORMANT', 'AT_RISK')
"""

TOP_CUSTOMERS_SQL = f"""
WITH v AS ({gold.CUSTOMER_LIFETIME_VALUE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_inflow DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, total_inflow, total_transactions
FROM v ORDER BY total_inflow DESC, customer_id LIMIT 10
"""

WINDOW_RANK_SQL = f"""
WITH e AS ({gold.ENRICHED_SQL}),
s AS (SELECT branch_region, txn_year_month, merchant,
             CAST(abs(sum(CAST(amount AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS spend
      FROM e WHERE NOT is_credit AND amount IS NOT NULL AND branch_region IS NOT NULL
        AND txn_year_month IS NOT NULL
      GROUP BY branch_region, txn_year_month, merchant)
SELECT branch_region, txn_year_month, merchant, spend,
       CAST(rank() OVER (PARTITION BY branch_region, txn_year_month ORDER BY spend DESC) AS INTEGER) AS spend_rank,
       CAST(row_number() OVER (PARTITION BY branch_region, txn_year_month
                               ORDER BY spend DESC, merchant COLLATE "C") AS INTEGER) AS row_num
FROM s
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT upper(trim(account_type, ' ')) AS category, count(*) AS account_count,
       CAST({gold._money_avg("balance")} AS DOUBLE) AS avg_balance, max(balance) AS max_balance
FROM accounts GROUP BY 1
"""

MONTHLY_FLOW_BY_REGION_SQL = f"""
WITH e AS ({gold.ENRICHED_SQL})
SELECT branch_region, txn_year_month, count(*) AS txn_count,
       {gold._money_sum("CASE WHEN is_credit THEN amount END")} AS total_credits,
       {gold._money_sum("CASE WHEN NOT is_credit THEN amount END")} AS total_debits,
       {gold._money_sum("amount")} AS net_flow
FROM e WHERE branch_region IS NOT NULL AND txn_year_month IS NOT NULL
GROUP BY branch_region, txn_year_month
"""

MERCHANT_SPEND_SUMMARY_SQL = f"""
WITH t AS ({silver.CLEAN_TRANSACTIONS_SQL})
SELECT merchant, count(*) AS txn_count, count(DISTINCT account_id) AS distinct_accounts,
       abs({gold._money_sum("CASE WHEN NOT is_credit THEN amount END")}) AS debit_spend
FROM t GROUP BY merchant
"""

CUSTOMER_360_SQL = f"""
WITH c AS ({silver.CLEAN_CUSTOMERS_SQL}),
a AS ({silver.CLEAN_ACCOUNTS_SQL}),
e AS ({gold.ENRICHED_SQL}),
ac AS (SELECT customer_id, count(*) AS account_count, count(*) FILTER (WHERE is_active) AS active_accounts,
              {gold._money_sum("balance")} AS total_balance
       FROM a WHERE customer_id IS NOT NULL GROUP BY customer_id),
tx AS (SELECT customer_id, count(*) AS txn_count, max(transaction_date) AS last_txn_date
       FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id),
lp AS (SELECT customer_id, {gold._money_sum("amount")} AS loans_paid
       FROM loan_payments WHERE status = 'POSTED' GROUP BY customer_id)
SELECT c.customer_id, c.full_name, coalesce(ac.account_count, 0) AS account_count,
       coalesce(ac.active_accounts, 0) AS active_accounts,
       coalesce(ac.total_balance, CAST(0 AS DECIMAL(18,2))) AS total_balance,
       coalesce(tx.txn_count, 0) AS txn_count, tx.last_txn_date,
       coalesce(lp.loans_paid, CAST(0 AS DECIMAL(18,2))) AS loans_paid
FROM c LEFT JOIN ac ON c.customer_id = ac.customer_id
LEFT JOIN tx ON c.customer_id = tx.customer_id
LEFT JOIN lp ON c.customer_id = lp.customer_id
"""

BRANCH_PERFORMANCE_SQL = f"""
WITH b AS ({silver.CLEAN_BRANCHES_SQL}),
a AS ({silver.CLEAN_ACCOUNTS_SQL}),
e AS ({gold.ENRICHED_SQL}),
d AS ({gold.DORMANT_ACCOUNT_ALERTS_SQL}),
ac AS (SELECT branch_id, count(*) AS account_count, {gold._money_sum("balance")} AS total_balance
       FROM a WHERE branch_id IS NOT NULL GROUP BY branch_id),
tx AS (SELECT branch_id, count(*) AS txn_count, {gold._money_sum("amount")} AS net_flow
       FROM e WHERE branch_id IS NOT NULL GROUP BY branch_id),
dm AS (SELECT a.branch_id, count(*) AS dormant_accounts
       FROM d JOIN a ON d.account_id = a.account_id
       WHERE d.activity_flag IN ('DORMANT', 'NEVER_USED') GROUP BY a.branch_id)
SELECT b.branch_id, b.branch_name, b.region, coalesce(ac.account_count, 0) AS account_count,
       coalesce(ac.total_balance, CAST(0 AS DECIMAL(18,2))) AS total_balance,
       coalesce(tx.txn_count, 0) AS txn_count,
       coalesce(tx.net_flow, CAST(0 AS DECIMAL(18,2))) AS net_flow,
       coalesce(dm.dormant_accounts, 0) AS dormant_accounts
FROM b LEFT JOIN ac ON b.branch_id = ac.branch_id
LEFT JOIN tx ON b.branch_id = tx.branch_id
LEFT JOIN dm ON b.branch_id = dm.branch_id
"""

INVENTORY_STATUS_SQL = """
WITH m AS (SELECT max(l_shipdate) AS latest FROM lineitem),
s AS (SELECT l_partkey, sum(l_quantity) AS sales FROM lineitem, m
      WHERE l_shipdate > latest - INTERVAL 30 DAY AND l_shipdate <= latest GROUP BY l_partkey),
j AS (SELECT p.p_type AS category, p.p_size AS stock, s.sales,
             CASE WHEN p.p_size < 10 AND s.sales > 100 THEN 'HIGH_PRIORITY_RESTOCK'
                  WHEN p.p_size < 50 THEN 'LOW_STOCK' ELSE 'NORMAL' END AS status
      FROM part p JOIN s ON p.p_partkey = s.l_partkey)
SELECT category, status, count(*) AS product_count, CAST(sum(stock) AS BIGINT) AS total_stock,
       sum(sales) AS total_sales
FROM j GROUP BY category, status
"""

TRANSACTION_DEDUP_LATEST_SQL = """
SELECT transaction_id, account_id, transaction_date, transaction_type, amount, merchant,
       channel, description, received_at, source_file
FROM (SELECT DISTINCT * FROM transactions WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT CAST(received_at AS DATE) AS arrival_date, received_at,
                  try_strptime(trim(transaction_date, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS ev
           FROM transactions)
SELECT arrival_date, count(*) AS rows_received, count(*) FILTER (WHERE ev IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ev) > 86400000000) AS late_rows,
       CAST(CASE WHEN max(d) >= 0 THEN (max(d) * 200 + 3600000000) // 7200000000
                 ELSE -((-max(d) * 200 + 3600000000) // 7200000000) END AS DOUBLE) / 100 AS max_delay_hours
FROM (SELECT *, CAST(epoch_us(received_at) - epoch_us(ev) AS HUGEINT) AS d FROM t) GROUP BY arrival_date
"""

DUPLICATE_TRANSACTION_AUDIT_SQL = """
SELECT (SELECT count(*) FROM transactions) AS total_rows,
       (SELECT count(*) FROM transactions WHERE transaction_id IS NULL) AS null_ids,
       (SELECT count(DISTINCT transaction_id) FROM transactions) AS distinct_ids,
       (SELECT count(*) FROM transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS exact_copy_rows,
       (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM transactions)
                              WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2)) AS corrected_ids
"""

CHANNEL_MIX_BY_REGION_SQL = f"""
WITH e AS ({gold.ENRICHED_SQL}),
c AS (SELECT branch_region, channel, count(*) AS txn_count FROM e
      WHERE branch_region IS NOT NULL GROUP BY branch_region, channel),
t AS (SELECT *, sum(txn_count) OVER (PARTITION BY branch_region) AS total FROM c)
SELECT branch_region, channel, txn_count,
       CAST((txn_count * 20000 + total) // (total * 2) AS DOUBLE) / 100 AS share_pct
FROM t
"""

STATUS_ACTIVITY_MISMATCH_SQL = f"""
SELECT account_id, customer_id, customer_name, status, activity_flag, days_since_last_txn, balance
FROM ({gold.DORMANT_ACCOUNT_ALERTS_SQL})
WHERE status = 'ACTIVE' AND activity_flag IN ('DORMANT', 'NEVER_USED')
"""
