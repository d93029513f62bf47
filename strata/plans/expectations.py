"""The banking quality rules and the jobs that apply them to the silver layer.

Rules judge the cleaned row.  Drop rules remove rows without keys; warn rules
only count.  Counts are observed on the write itself, so recording them costs
no second scan of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import half_up_quotient_sql
from strata.operators.quality import (DROP, FAIL, WARN, ExpectationFailed, Rule, check_fail_rules,
                                      guard_fail_rules, keep_passing, passes, violation_report)
from strata.plans import silver
from strata.session import new_work_dir

# Rules of the silver layer, per entity, in the order they are declared.
SILVER_RULES: dict[str, list[Rule]] = {
    "customers": [
        Rule("valid_customer_id", "customer_id IS NOT NULL", DROP),
        Rule("valid_email_format", "email LIKE '%@%'", WARN),
    ],
    "accounts": [
        Rule("valid_account_id", "account_id IS NOT NULL", DROP),
        Rule("valid_customer_fk", "customer_id IS NOT NULL", DROP),
        Rule("non_negative_balance", "balance >= 0 OR account_type = 'CREDIT'", WARN),
    ],
    "transactions": [
        Rule("valid_transaction_id", "transaction_id IS NOT NULL", DROP),
        Rule("valid_account_fk", "account_id IS NOT NULL", DROP),
        Rule("non_zero_amount", "amount <> 0", WARN),
    ],
    "branches": [
        Rule("valid_branch_id", "branch_id IS NOT NULL", DROP),
    ],
}

# One-pass rule set for transaction monitoring.
TRANSACTION_MONITOR_RULES = [
    Rule("valid_transaction_id", "transaction_id IS NOT NULL"),
    Rule("valid_account_fk", "account_id IS NOT NULL"),
    Rule("non_zero_amount", "amount <> 0"),
    Rule("parsed_date", "transaction_date IS NOT NULL"),
    Rule("known_channel", "channel IN ('ONLINE','MOBILE','BRANCH','ATM','POS')"),
]

ENTITIES = ("customers", "accounts", "branches", "transactions")


def write_checked(df: DataFrame, rules: list[Rule], path: str, label: str) -> dict:
    """Write the rows passing the drop rules and return per-rule counts.

    Returns ``total_rows``, ``rows_kept`` and one count per rule, all gathered
    by observations on the write (input rows before the filter, kept rows
    after it).
    """
    from pyspark.sql import Observation
    check_fail_rules(df, rules)
    seen, kept_obs = Observation(f"{label}_in"), Observation(f"{label}_kept")
    counted = df.observe(seen, F.count(F.lit(1)).alias("total_rows"),
                         *[F.count_if(~passes(r)).alias(r.name) for r in rules])
    kept = guard_fail_rules(keep_passing(counted, rules), rules)
    kept = kept.observe(kept_obs, F.count(F.lit(1)).alias("rows_kept"))
    kept.write.mode("overwrite").parquet(path)
    metrics = dict(seen.get)
    metrics["rows_kept"] = kept_obs.get["rows_kept"]
    return metrics


def apply_silver_rules(spark: SparkSession, base: str, action: str) -> DataFrame:
    """Clean each entity, write it under the rules and report the counts of one action."""
    work = new_work_dir(spark, f"expect-{action}")
    cleaned = silver.silver_tables(spark, base)
    rows = []
    for entity in ENTITIES:
        rules = SILVER_RULES[entity]
        applied = [r for r in rules if r.action == action]
        if not applied:
            continue
        m = write_checked(cleaned[entity], applied, f"{work}/{entity}", entity)
        for r in applied:
            rows.append((entity, r.name, int(m["total_rows"]), int(m[r.name]), int(m["rows_kept"])))
    schema = "table_name string, rule_name string, total_rows bigint, violations bigint, rows_kept bigint"
    return spark.createDataFrame(rows, schema)


def expect_warn_job(spark: SparkSession, base: str) -> DataFrame:
    """Warn rules: every row is written; violations are counted per rule."""
    return apply_silver_rules(spark, base, WARN).select(
        "table_name", "rule_name", "total_rows", "violations")


def expect_drop_job(spark: SparkSession, base: str) -> DataFrame:
    """Drop rules: only passing rows are written; violations counted before the filter."""
    return apply_silver_rules(spark, base, DROP).select(
        "table_name", "rule_name", "violations", "rows_kept")


def expect_all_job(spark: SparkSession, base: str) -> DataFrame:
    """A named rule set over cleaned transactions, evaluated in one pass."""
    t = silver.clean_transactions_job(spark, base)
    report = violation_report(t, TRANSACTION_MONITOR_RULES)
    pct = F.expr(half_up_quotient_sql("violations * 10000", "total_rows")).cast("double") / 100
    return report.select("rule_name", "total_rows", "violations", pct.alias("violation_pct"))


def expect_fail_job(spark: SparkSession, base: str) -> DataFrame:
    """Two guarded writes of cleaned accounts: one passes, one may abort.

    A failing run raises before anything is written, so the target keeps its
    previous contents.
    """
    work = new_work_dir(spark, "expect-fail")
    target = f"{work}/accounts"
    accounts = silver.clean_accounts_job(spark, base)
    runs = [(1, Rule("valid_account_id", "account_id IS NOT NULL", FAIL)),
            (2, Rule("valid_branch_fk", "branch_id IS NOT NULL", FAIL))]
    rows = []
    for run_number, rule in runs:
        try:
            m = write_checked(accounts, [rule], f"{target}/v{run_number}", f"fail{run_number}")
            rows.append((run_number, rule.name, "WRITTEN", int(m["rows_kept"])))
        except ExpectationFailed:
            rows.append((run_number, rule.name, "FAILED", 0))
    return spark.createDataFrame(
        rows, "run_number int, rule_name string, outcome string, rows_written bigint")


# ---- reference SQL (DuckDB dialect) ----------------------------------------

def _violations_sql(table_sql: str, entity: str, rules: list[Rule], cols: str) -> str:
    parts = []
    for r in rules:
        parts.append(
            f"SELECT '{entity}' AS table_name, '{r.name}' AS rule_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) AS violations, "
            f"count(*) FILTER (WHERE {' AND '.join(f'coalesce({d.predicate}, false)' for d in SILVER_RULES[entity] if d.action == DROP) or 'true'}) AS rows_kept "
            f"FROM ({table_sql})")
    return " UNION ALL ".join(f"SELECT {cols} FROM ({p})" for p in parts)


_CLEAN_SQL = {
    "customers": silver.CLEAN_CUSTOMERS_SQL,
    "accounts": silver.CLEAN_ACCOUNTS_SQL,
    "branches": silver.CLEAN_BRANCHES_SQL,
    "transactions": silver.CLEAN_TRANSACTIONS_SQL,
}

EXPECT_WARN_SQL = " UNION ALL ".join(
    _violations_sql(_CLEAN_SQL[e], e, [r for r in SILVER_RULES[e] if r.action == WARN],
                    "table_name, rule_name, total_rows, violations")
    for e in ENTITIES if any(r.action == WARN for r in SILVER_RULES[e]))

EXPECT_DROP_SQL = " UNION ALL ".join(
    _violations_sql(_CLEAN_SQL[e], e, [r for r in SILVER_RULES[e] if r.action == DROP],
                    "table_name, rule_name, violations, rows_kept")
    for e in ENTITIES)

EXPECT_ALL_SQL = " UNION ALL ".join(
    f"""SELECT '{r.name}' AS rule_name, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) AS violations,
       CAST(CASE WHEN count(*) = 0 THEN NULL ELSE
            (count(*) FILTER (WHERE NOT coalesce({r.predicate}, false)) * 20000 + count(*)) // (count(*) * 2)
            END AS DOUBLE) / 100 AS violation_pct
FROM ({silver.CLEAN_TRANSACTIONS_SQL})""" for r in TRANSACTION_MONITOR_RULES)

EXPECT_FAIL_SQL = """
SELECT 1 AS run_number, 'valid_account_id' AS rule_name,
       CASE WHEN count(*) FILTER (WHERE account_id IS NULL) = 0 THEN 'WRITTEN' ELSE 'FAILED' END AS outcome,
       CASE WHEN count(*) FILTER (WHERE account_id IS NULL) = 0 THEN count(*) ELSE 0 END AS rows_written
FROM accounts
UNION ALL
SELECT 2, 'valid_branch_fk',
       CASE WHEN count(*) FILTER (WHERE branch_id IS NULL) = 0 THEN 'WRITTEN' ELSE 'FAILED' END,
       CASE WHEN count(*) FILTER (WHERE branch_id IS NULL) = 0 THEN count(*) ELSE 0 END
FROM accounts
"""
