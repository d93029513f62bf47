import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.operators.quality import FAIL, Rule
from strata.sources.files import CSV_WRITE_OPTIONS, path_exists, stream_csv_folder
from strata.streaming import flows, stateful
from strata.streaming.ingest import ingest_files

SCHEMA = "id long, v string, at timestamp"


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.options(**CSV_WRITE_OPTIONS) \
        .mode("append").csv(folder)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_triggered_runs_resume_without_loss_or_repeat(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, [(i, "a", at(1)) for i in range(5)], landing)
    assert ingest_files(spark, landing, schema, target, ckpt) == 5
    land(spark, [(i, "b", at(2)) for i in range(3)], landing)
    assert ingest_files(spark, landing, schema, target, ckpt) == 3
    assert ingest_files(spark, landing, schema, target, ckpt) == 0
    assert spark.read.parquet(target).count() == 8


def test_append_flows_keep_separate_progress(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    land(spark, [(i, "a", at(1)) for i in range(5)], f"{scratch}/a")
    land(spark, [(i, "b", at(1)) for i in range(3)], f"{scratch}/b")
    table, ckpts = f"{scratch}/table", f"{scratch}/ckpts"
    for _ in range(2):  # the second round is a restart of both flows
        flows.append_flow(stream_csv_folder(spark, f"{scratch}/a", schema), table, "a", ckpts)
        flows.append_flow(stream_csv_folder(spark, f"{scratch}/b", schema), table, "b", ckpts)
    out = flows.read_flows(spark, table, ["a", "b"])
    assert out.count() == 8
    assert {r["flow_name"]: r["count"] for r in out.groupBy("flow_name").count().collect()} == {"a": 5, "b": 3}


def test_backfill_runs_once(spark, scratch):
    batch = spark.createDataFrame([(1, "h", at(1))], SCHEMA)
    assert flows.backfill_once(batch, f"{scratch}/t", "backfill") is True
    assert flows.backfill_once(batch, f"{scratch}/t", "backfill") is False
    assert flows.read_flows(spark, f"{scratch}/t", ["backfill"]).count() == 1


def test_first_arrival_dedup(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    rows = [(1, "late", at(3)), (1, "first", at(1)), (2, "x", at(2)), (2, "x", at(2)),
            (None, "n", at(1)), (None, "n", at(1))]
    land(spark, rows, f"{scratch}/in")
    out = stateful.first_arrival_dedup(stream_csv_folder(spark, f"{scratch}/in", schema), "id", "at",
                                       "40 days", f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt")
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(1, "first", at(1)), (2, "x", at(2)), (None, "n", at(1)), (None, "n", at(1))],
                         key=repr)


def test_windowed_counts_and_skipped_batches(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    land(spark, [(1, "a", at(1, 0)), (2, "a", at(1, 0)), (3, "b", at(1, 1))], f"{scratch}/in")
    out = stateful.windowed_aggregate(stream_csv_folder(spark, f"{scratch}/in", schema), "at",
                                      "1 hour", "40 days", ["v"], [F.count(F.lit(1)).alias("n")],
                                      f"{scratch}/w", f"{scratch}/ckpt")
    assert sorted((r["window_start"], r["v"], r["n"]) for r in out.collect()) == [
        (at(1, 0), "a", 2), (at(1, 1), "b", 1)]
    kept, report = stateful.skip_change_batches(
        stream_csv_folder(spark, f"{scratch}/in", schema), "v", F.col("id") == 3,
        f"{scratch}/pass", f"{scratch}/rep", f"{scratch}/ckpt2")
    assert sorted((r["v"], r["row_count"], r["skipped"]) for r in report.collect()) == [
        ("a", 2, False), ("b", 1, True)]
    assert kept.count() == 2


def test_first_arrival_dedup_across_runs(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    args = (f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt")
    land(spark, [(1, "first", at(1)), (2, "x", at(1))], f"{scratch}/in")
    stateful.first_arrival_dedup(stream_csv_folder(spark, f"{scratch}/in", schema), "id", "at", "40 days", *args)
    land(spark, [(1, "again", at(5)), (3, "new", at(5)), (None, "n", at(5))], f"{scratch}/in")
    out = stateful.first_arrival_dedup(stream_csv_folder(spark, f"{scratch}/in", schema), "id", "at",
                                       "40 days", *args)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(
        [(1, "first", at(1)), (2, "x", at(1)), (3, "new", at(5)), (None, "n", at(5))], key=repr)


def test_fail_rule_stops_the_stream_before_it_writes(spark, scratch):
    from pyspark.sql import types as T
    schema, rules = T.StructType.fromDDL(SCHEMA), [Rule("has_id", "id IS NOT NULL", FAIL)]
    paths = f"{scratch}/out", f"{scratch}/metrics", f"{scratch}/ckpt"
    land(spark, [(1, "a", at(1)), (None, "b", at(1))], f"{scratch}/in")
    with pytest.raises(StreamingQueryException, match="has_id"):
        stateful.checked_stream(stream_csv_folder(spark, f"{scratch}/in", schema), rules, *paths)
    assert not path_exists(spark, paths[0])
