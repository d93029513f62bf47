import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators import audits, changes, joins, layout, quality, ranking
from strata.plans import reports
from strata.sources.catalog import TableStore


def test_rules_treat_null_as_violation(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    warn = quality.Rule("positive", "x > 0", quality.WARN)
    drop = quality.Rule("positive", "x > 0", quality.DROP)
    report = quality.violation_report(df, [warn]).first()
    assert (report["total_rows"], report["violations"]) == (3, 2)
    assert quality.keep_passing(df, [warn]).count() == 3
    assert quality.keep_passing(df, [drop]).count() == 1


def test_fail_rule_raises_before_writing(spark, scratch):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    rule = quality.Rule("x_present", "x IS NOT NULL", quality.FAIL)
    with pytest.raises(quality.ExpectationFailed):
        quality.write_with_expectations(df, [rule], f"{scratch}/out")
    from strata.sources.files import path_exists
    assert not path_exists(spark, f"{scratch}/out")


def test_lookup_join_hot_key_split_equals_plain_join(spark):
    fact = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0)] + [(None, i) for i in range(40)],
                                 "fk long, n int")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "pk long, name string")
    plain = sorted(map(tuple, fact.join(dim, F.col("fk") == F.col("pk"), "left").collect()), key=str)
    split = joins.lookup_join(fact, dim, "fk", "pk", max_broadcast_rows=1, hot_key_rows=10)
    assert sorted(map(tuple, split.collect()), key=str) == plain


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 101).alias("v"), F.col("id"))
    got = ranking.global_position(df.repartition(5), [F.desc("v"), F.asc("id")])
    want = sorted((i + 1, r["v"], r["id"]) for i, r in enumerate(
        sorted(df.collect(), key=lambda r: (-r["v"], r["id"]))))
    assert sorted((r["position"], r["v"], r["id"]) for r in got.collect()) == want


def test_orphans_count_null_keys(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "fk long")
    parent = spark.createDataFrame([(1,)], "pk long")
    assert audits.orphan_count(child, "fk", parent, "pk", "r").first()["orphan_count"] == 2


def test_layout_rewrites_keep_rows(spark, scratch):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"),
                                     F.col("id"))
    clustered = layout.cluster_by_range(df, ["a"], f"{scratch}/c", 4)
    assert layout.multiset_equal(df, clustered)
    ranges = sorted((r["min_a"], r["max_a"]) for r in layout.file_ranges(clustered, ["a"]).collect())
    assert all(ranges[i][1] <= ranges[i + 1][0] for i in range(len(ranges) - 1))
    assert layout.multiset_equal(df, layout.zorder(df, ["a", "b"], f"{scratch}/z", 4))
    store = TableStore(spark, f"strata_layout_{uuid.uuid4().hex[:8]}", scratch).create()
    store.write("k", clustered)
    assert layout.files_for(10, 4) == 3 and layout.compact_table(store, "k").select("_metadata.file_path").distinct().count() == 1
    assert layout.multiset_equal(df, store.read("k"))


def test_clustering_splits_a_hot_key(spark, scratch):
    df = spark.range(0, 8000).select(F.when(F.col("id") % 2 == 0, 20).otherwise(F.col("id") % 37).alias("a"), "id")
    files = layout.file_ranges(layout.cluster_by_range(df, ["a"], f"{scratch}/hot", 8), ["a"]).collect()
    assert sum(r["row_count"] for r in files) == 8000
    assert max(r["row_count"] for r in files) < 2000
    ranges = sorted((r["min_a"], r["max_a"]) for r in files)
    assert all(ranges[i][1] <= ranges[i + 1][0] for i in range(len(ranges) - 1))


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "b"), (None, "a"), (3, "a")], "x long, s string")
    prof = {r["column_name"]: r for r in audits.column_profile(df).collect()}
    assert (prof["x"]["null_count"], prof["x"]["distinct_count"], prof["x"]["min_value"],
            prof["x"]["max_value"]) == (1, 2, "1", "3")
    assert (prof["s"]["distinct_count"], prof["s"]["min_value"]) == (2, "a")


def test_sorted_rewrites_have_more_files_for_larger_tables(spark, monkeypatch):
    from strata.plans import layout_jobs
    monkeypatch.setattr(layout_jobs.layout, "stored_bytes", lambda df: 1 << 30)
    assert layout_jobs.rewrite_files(spark.range(1)) == 32


def test_sorted_rewrites_have_more_files_for_rows_that_compress_well(spark, monkeypatch):
    from strata.plans import layout_jobs
    monkeypatch.setattr(layout_jobs.layout, "stored_bytes", lambda df: 1)
    assert layout_jobs.rewrite_files(spark.range(9_500_000)) == 10


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_join_on_their_keys_without_another_shuffle(spark):
    rows = spark.range(30).select((F.col("id") % 7).alias("k"), F.col("id").alias("at"), F.lit("x").alias("v"))
    latest = changes.latest_per_key(rows, ["k"], ["at"])
    assert {r["k"]: r["at"] for r in latest.collect()} == {k: max(range(k, 30, 7)) for k in range(7)}
    assert plan_of(latest.join(spark.range(9).hint("merge"), F.col("k") == F.col("id"))).count("Exchange hashpartitioning") == 2


def test_zorder_splits_rows_that_share_a_code(spark, scratch):
    """One far outlier leaves all other rows with the same code."""
    df = spark.range(4000).select(F.when(F.col("id") == 0, 1 << 50).otherwise(F.col("id") % 5).alias("a"), "id", F.lit(1).alias("b"))
    files = layout.file_ranges(layout.zorder(df, ["a", "b"], f"{scratch}/outlier", 8), ["a"]).collect()
    assert sum(r["row_count"] for r in files) == 4000
    assert max(r["row_count"] for r in files) < 1000


def test_tables_are_compared_as_multisets_in_one_pass(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(value):
        seen.add(1)
        return value

    rows = spark.range(50).select(F.udf(noted, "long")(F.col("id") % 9).alias("a"))
    assert layout.multiset_equal(rows, spark.range(50).selectExpr("id % 9 AS a"))
    assert seen.value == 50
    ones, nulls = spark.range(3).selectExpr("1L AS a"), spark.range(3).selectExpr("CAST(NULL AS BIGINT) AS a")
    assert layout.multiset_equal(nulls, nulls) and not layout.multiset_equal(ones, nulls)
    assert not layout.multiset_equal(ones, ones.limit(2)) and not layout.multiset_equal(ones.limit(2), ones)


def test_duplicate_audit_shuffles_whole_rows_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "a"), (None, "a"), (None, "b")]
    audit = reports.duplicate_transaction_audit(spark.createDataFrame(rows, "transaction_id long, memo string"))
    assert tuple(audit.first()) == (8, 3, 2, 3, 1)
    assert plan_of(audit).count("Exchange hashpartitioning") == 1
    empty = reports.duplicate_transaction_audit(spark.createDataFrame([], "transaction_id long, memo string"))
    assert tuple(empty.first()) == (0, 0, 0, 0, 0)


def test_profile_shuffles_single_values_not_rows(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (1, "A", None), (None, "a ", 0.5)], "k long, t string, x double")
    prof = audits.column_profile(df)
    assert {r["column_name"]: r["distinct_count"] for r in prof.collect()} == {"k": 1, "t": 3, "x": 1}
    assert "Expand" not in prof._jdf.queryExecution().optimizedPlan().toString()
