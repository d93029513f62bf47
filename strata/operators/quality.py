"""Data-quality expectations: named SQL predicates with a warn, drop or fail action.

A row passes a rule only when its predicate is TRUE; FALSE and NULL violate.
Violation counts for any number of rules come from one aggregate pass
(``count_if`` per rule, then ``stack`` into one row per rule), or, while a
table is being written, from an ``Observation`` attached to the write so that
counting costs no extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is violated; nothing has been written."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN


def passes(rule: Rule) -> Column:
    """TRUE exactly when the row satisfies the rule (NULL counts as a violation)."""
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def _count_columns(rules: list[Rule]) -> list[Column]:
    return [F.count_if(~passes(r)).alias(f"__v{i}") for i, r in enumerate(rules)]


def violation_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule_name, action, total_rows, violations (one scan)."""
    if not rules:
        raise ValueError("no rules")
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *_count_columns(rules))
    pieces = ", ".join(f"'{r.name}', '{r.action}', `__v{i}`" for i, r in enumerate(rules))
    return counts.select(
        F.col("total_rows"),
        F.expr(f"stack({len(rules)}, {pieces}) AS (rule_name, action, violations)"))\
        .select("rule_name", "action", "total_rows", F.col("violations").cast("bigint"))


def keep_passing(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that pass every drop rule; warn rules keep every row."""
    cond = F.lit(True)
    for r in rules:
        if r.action == DROP:
            cond = cond & passes(r)
    return df.filter(cond)


def guard_fail_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Make any row violating a fail rule abort the job that evaluates it.

    ``raise_error`` sits inside the filter condition, so column pruning and
    filter reordering cannot remove it.
    """
    out = df
    for r in rules:
        if r.action == FAIL:
            out = out.filter(F.when(passes(r), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"expectation {r.name} violated"))))
    return out


def check_fail_rules(df: DataFrame, rules: list[Rule]) -> None:
    """Raise ``ExpectationFailed`` naming the first violated fail rule (one pass)."""
    fail_rules = [r for r in rules if r.action == FAIL]
    if not fail_rules:
        return
    row = df.agg(*_count_columns(fail_rules)).first()
    for i, r in enumerate(fail_rules):
        if row[f"__v{i}"]:
            raise ExpectationFailed(f"expectation {r.name} violated by {row[f'__v{i}']} rows")


def observed(df: DataFrame, rules: list[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule violation counts as metrics, filled in when ``df`` is written."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(~passes(r)).alias(r.name) for r in rules]
    return df.observe(obs, *metrics), obs


def write_with_expectations(df: DataFrame, rules: list[Rule], path: str,
                            name: str = "expectations") -> dict:
    """Write ``df`` after applying the rules, and return the observed counts.

    Fail rules are checked before anything is written; counts cover all input
    rows (they are observed before the drop filter).
    """
    check_fail_rules(df, rules)
    watched, obs = observed(df, rules, name)
    guard_fail_rules(keep_passing(watched, rules), rules).write.mode("overwrite").parquet(path)
    return obs.get
