import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import changes

KV = "k long, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "c"), (3, "d")], KV)
    assert rows(changes.upsert(target, source, ["k"])) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_null_keys_insert_again_and_duplicates_fail(spark):
    target = spark.createDataFrame([(None, "x")], KV)
    merged = changes.upsert(target, spark.createDataFrame([(None, "x")], KV), ["k"])
    assert merged.count() == 2
    with pytest.raises(changes.DuplicateKeyError):
        changes.upsert(target, spark.createDataFrame([(1, "a"), (1, "b")], KV), ["k"])


def test_upsert_with_sequence_updates_every_matching_copy(spark):
    schema = "k long, v string, seq int"
    target = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 1)], schema)
    source = spark.createDataFrame([(1, "new", 3), (1, "old", 2), (None, "n", 9)], schema)
    out = rows(changes.upsert(target, source, ["k"], sequence="seq"))
    assert out == sorted([(1, "new", 3), (1, "new", 3), (2, "b", 1), (None, "n", 9)], key=repr)


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "c"), (3, "d")], KV)
    once = changes.upsert(target, source, ["k"])
    assert rows(changes.upsert(once, source, ["k"])) == rows(once)


def test_merge_with_delete(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], KV)
    source = spark.createDataFrame([(1, "x", "DELETE"), (2, "y", "UPDATE"), (4, "z", "INSERT"),
                                    (5, "w", "DELETE")], "k long, v string, op string")
    out = changes.merge_with_delete(target, source, ["k"], F.col("op") == "DELETE", ["k", "v"])
    assert rows(out) == [(2, "y"), (3, "c"), (4, "z")]


FEED = "customer_id long, change_id long, operation string, changed_at timestamp, city string, email string"


def ts(h):
    return dt.datetime(2024, 1, 1, h)


def scd2(df):
    return changes.scd2_history(df, "customer_id", "changed_at", "change_id", ["city"], ["email"],
                                F.col("operation") == "DELETE")


def test_scd2_late_change_splits_versions(spark):
    feed = spark.createDataFrame([(1, 1, "INSERT", ts(1), "a", "e1"), (1, 3, "UPDATE", ts(3), "a", "e3"),
                                  (1, 2, "UPDATE", ts(2), "b", "e2")], FEED)
    out = rows(scd2(feed).select("city", "email", "__START_AT", "__END_AT"))
    assert out == [("a", "e1", ts(1), ts(2)), ("a", "e3", ts(3), None), ("b", "e2", ts(2), ts(3))]


def test_scd2_in_place_update_delete_and_ties(spark):
    feed = spark.createDataFrame([
        (1, 1, "INSERT", ts(1), "a", "e1"), (1, 2, "UPDATE", ts(2), "a", "e2"),
        (1, 2, "UPDATE", ts(2), "a", "e2"),            # exact copy
        (1, 3, "UPDATE", ts(4), "z", "lost"), (1, 4, "UPDATE", ts(4), "b", "e4"),  # tie: greater id counts
        (1, 5, "DELETE", ts(5), None, None), (1, 6, "INSERT", ts(6), "b", "e6")], FEED)
    out = rows(scd2(feed).select("city", "email", "__START_AT", "__END_AT"))
    assert out == [("a", "e2", ts(1), ts(4)), ("b", "e4", ts(4), ts(5)), ("b", "e6", ts(6), None)]


def test_scd2_refresh_equals_full_rebuild(spark):
    all_rows = [(k, i, "UPDATE", ts(i), c, f"e{i}") for k in (1, 2) for i, c in
                [(1, "a"), (2, "b"), (3, "b"), (4, "a")]]
    early = spark.createDataFrame([r for r in all_rows if r[1] in (1, 3)], FEED)
    late = spark.createDataFrame([r for r in all_rows if r[1] in (2, 4) and r[0] == 1], FEED)
    history, log = scd2(early), early
    refreshed, _ = changes.scd2_refresh(history, log, late, "customer_id", sequence="changed_at",
                                        tiebreak="change_id", tracked=["city"], untracked=["email"],
                                        is_delete=F.col("operation") == "DELETE")
    assert rows(refreshed) == rows(scd2(early.unionByName(late)))


def test_scd1_order_and_replay_independent(spark):
    a = spark.createDataFrame([(1, 1, "INSERT", ts(1), "a", "e"), (2, 2, "INSERT", ts(1), "x", "e")], FEED)
    b = spark.createDataFrame([(1, 3, "UPDATE", ts(2), "b", "e"), (2, 4, "DELETE", ts(2), None, None)], FEED)

    def state(*batches):
        s = batches[0]
        for nxt in batches[1:]:
            s = changes.scd1_state(s.unionByName(nxt), "customer_id", "changed_at", "change_id")
        return rows(changes.scd1_current(changes.scd1_state(s, "customer_id", "changed_at", "change_id"),
                                         F.col("operation") == "DELETE", ["customer_id", "city"]))

    assert state(a, b) == state(b, a) == state(a, b, b) == [(1, "b")]


def test_restore_and_snapshot_laws(spark):
    feed = spark.createDataFrame([(1, 1, "INSERT", ts(1), "a", "e"), (1, 2, "UPDATE", ts(5), "b", "e"),
                                  (2, 3, "INSERT", ts(6), "c", "e")], FEED)
    history = scd2(feed)
    t, restore_at = F.lit(ts(3)), F.lit(ts(9))
    restored = changes.restore_as_of(history, "customer_id", ["city", "email"], t, restore_at)
    assert restored.count() == history.count() + 1
    at_t = rows(changes.snapshot_as_of(history, t).select("customer_id", "city", "email"))
    after = rows(changes.snapshot_as_of(restored, F.lit(ts(10))).select("customer_id", "city", "email"))
    assert at_t == after == [(1, "a", "e")]


def test_keyed_diff_then_apply(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], KV)
    clone = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d"), (3, None)], KV)
    diff = changes.keyed_diff(source, clone, "k")
    assert rows(diff) == [(2, "UPDATE"), (4, "DELETE")]
    applied = changes.apply_diff(clone, source, diff, "k")
    assert rows(applied) == rows(source)
    assert changes.keyed_diff(source, applied, "k").count() == 0


def test_retracking_keeps_the_current_customers(spark, data_dir):
    """A new list of tracked columns changes when versions begin, never what the open ones hold."""
    from strata.plans import changes as jobs
    folder = str(data_dir / "sf0.001")
    before = jobs.cdc_scd2_job(spark, folder).where("__END_AT IS NULL").drop("__START_AT", "__END_AT")
    after = jobs.scd2_tracked_columns_change_job(spark, folder).where("__END_AT IS NULL").drop("__START_AT", "__END_AT")
    assert before.count() > 0 and sorted(map(str, before.collect())) == sorted(map(str, after.collect()))
