"""Streams that keep stored results: the result must not depend on how the stream is cut or restarted."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.operators.changes import scd2_history
from strata.operators.quality import DROP, FAIL, Rule
from strata.sources.files import stream_format
from strata.streaming import bursts, deliveries
from strata.streaming.keyed import KeyedTable, stream_history

CHANGES = "id long, at timestamp, change long, operation string, city string"
TRANSACTIONS = "transaction_id long, account_id long, amount double, event_time timestamp, received_at timestamp"
START = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(map(str, df.collect()))


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def changes():
    """Invented changes with ties, copies, unchanged values, deletes and returning keys."""
    pick = random.Random(3)
    rows = [(pick.randrange(8), START + dt.timedelta(hours=pick.randrange(30)), i,
             pick.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), pick.choice(["A", "B", None])) for i in range(120)]
    return rows + rows[:10]


@pytest.mark.parametrize("waves", [1, 5])
def test_streamed_history_equals_one_batch(spark, scratch, changes, waves):
    pick = random.Random(waves)
    late_first = pick.sample(changes, len(changes))
    gone = F.col("operation") == "DELETE"
    for wave in range(waves):
        land(spark, late_first[wave::waves], CHANGES, f"{scratch}/in")
        stream = stream_format(spark, "parquet", f"{scratch}/in", spark.createDataFrame([], CHANGES).schema)
        history, current = stream_history(stream, f"{scratch}/out", "id", "at", "change", ["city"], gone)
    whole = scd2_history(spark.createDataFrame(changes, CHANGES), "id", "at", "change", ["city"], [], gone)
    assert rows_of(history.select(*whole.columns)) == rows_of(whole)
    assert rows_of(current) == rows_of(whole.where("__END_AT IS NULL").select("id", "city"))


def test_keyed_table_replays_folds_and_keeps_other_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k", "k long, v string", fold_every=2)
    assert table.read().isEmpty()
    state = {}
    for batch_id, change in enumerate([{1: "a", 2: "b", None: "n"}, {2: "c"}, {3: "d", None: None}, {1: None}, {4: "e"}]):
        state |= change
        keys = spark.createDataFrame([(k,) for k in change], "k long")
        rows = spark.createDataFrame([(k, v) for k, v in change.items() if v], "k long, v string")
        for _ in range(2):  # the second time as after a failure
            table.write(batch_id, keys, rows)
            assert {(r.k, r.v) for r in table.read().collect()} == {(k, v) for k, v in state.items() if v}
    assert {r.k for r in table.read(before=2).collect()} == {1, 2, None}


def burst(account, start, minutes, count, total):
    return account, START + dt.timedelta(minutes=start), START + dt.timedelta(minutes=start + minutes), count, Decimal(total)


def test_bursts_merge_over_batches_and_restarts(spark, scratch):
    def debit(i, account, minute, amount=-1.1, arrived=None):
        return i, account, amount, START + dt.timedelta(minutes=minute), START + dt.timedelta(minutes=arrived or minute)

    waves = [
        [debit(1, 7, 0), debit(2, 7, 60), debit(3, 7, 180), debit(4, 7, 240), debit(5, 8, 0), debit(6, 8, 61), debit(7, 8, 122)],
        # a late debit joins both runs of account 7; a copy, a correction and a credit do not count
        [debit(8, 7, 120, arrived=900), debit(5, 8, 0), debit(6, 8, 30, arrived=950), debit(9, 8, 62, 5.0)],
        [debit(None, 9, 10), debit(None, 9, 10), debit(None, 9, 10), debit(10, None, 10), (11, 9, -1.0, None, START)],
    ]
    expected = {burst(7, 0, 240, 5, "5.50"), burst(9, 10, 0, 3, "3.30")}
    for name, cut in (("three", waves), ("one", [sum(waves, [])])):
        for wave in cut:
            land(spark, wave, TRANSACTIONS, f"{scratch}/{name}")
            stream = stream_format(spark, "parquet", f"{scratch}/{name}", spark.createDataFrame([], TRANSACTIONS).schema)
            query = bursts.watch_bursts(stream, f"{scratch}/{name}-out", processing_time="1 second")
            query.processAllAvailable()
            query.stop()
        assert set(map(tuple, bursts.burst_table(spark, f"{scratch}/{name}-out").read().collect())) == expected


def test_failed_delivery_is_read_again_under_new_rules(spark, scratch):
    schema = "id long, month string"
    for month, ids in (("01", [1, 2]), ("02", [3, None]), ("03", [4, 4])):
        land(spark, [(i, month) for i in ids], schema, f"{scratch}/in")

    def run(action, number):
        stream = stream_format(spark, "parquet", f"{scratch}/in", spark.createDataFrame([], schema).schema, 1)
        deliveries.deliver_checked(stream, [Rule("has_id", "id IS NOT NULL", action)], F.col("month"), number, f"{scratch}/t")

    def stored():
        return sorted(r.id for r in spark.read.parquet(f"{scratch}/t/data").collect())

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="has_id"):
            run(FAIL, 1)
        assert stored() == [1, 2]
    run(DROP, 2)
    run(DROP, 3)
    assert stored() == [1, 2, 3, 4, 4]
    report = spark.read.parquet(f"{scratch}/t/report").orderBy("delivery")
    assert [tuple(r)[:4] for r in report.collect()] == [("01", 1, 2, 2), ("02", 2, 2, 1), ("03", 2, 2, 2)]


def test_late_rows_are_those_before_the_carried_watermark(spark, scratch):
    day = dt.timedelta(days=1)
    second = dt.timedelta(seconds=1)
    waves = [[START + 9 * day, START], [START + 6 * day, START + 6 * day - second, START + 6 * day - second, START + 20 * day, None],
             [START + 16 * day, START + 17 * day]]
    for name in ("a", "b"):
        for wave in waves:
            land(spark, [(t,) for t in (wave if name == "a" else wave[::-1])], "t timestamp", f"{scratch}/{name}")
            stream = stream_format(spark, "parquet", f"{scratch}/{name}", spark.createDataFrame([], "t timestamp").schema, 1)
            counts = deliveries.count_late_rows(stream, "t", "3 days", f"{scratch}/{name}-out")
        found = {r.event_date.day: (r.rows_received, r.rows_dropped) for r in counts.collect()}
        assert found == {1: (1, 0), 10: (1, 0), 7: (1, 0), 6: (2, 2), 21: (1, 0), 17: (1, 1), 18: (1, 0)}


@pytest.mark.parametrize("at_once", [1, 2, 9])
def test_deliveries_of_one_micro_batch_count_one_after_the_other(spark, scratch, at_once):
    days = {None: [1, 2], "01": [30, 10], "02": [26, 27, None], "03": [28, 23], "04": [40, 27]}
    schema = "id long, month string, t timestamp"
    for month, found in days.items():
        rows = [(d, month, d and START + dt.timedelta(days=d)) for d in found]
        land(spark, rows, schema, f"{scratch}/in")

    def stream():
        return stream_format(spark, "parquet", f"{scratch}/in", spark.createDataFrame([], schema).schema, at_once)

    with pytest.raises(StreamingQueryException, match="has_id"):
        deliveries.deliver_checked(stream(), [Rule("has_id", "id IS NOT NULL", FAIL)], F.col("month"), 1, f"{scratch}/t")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/t/data").collect()) == [1, 2, 10, 30]
    deliveries.deliver_checked(stream(), [Rule("has_id", "id IS NOT NULL", DROP)], F.col("month"), 2, f"{scratch}/t")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/t/data").collect()) == [1, 2, 10, 23, 26, 27, 27, 28, 30, 40]
    report = spark.read.parquet(f"{scratch}/t/report").select("delivery", "run_number", "rows_received", "rows_written")
    assert set(map(tuple, report.collect())) == {(None, 1, 2, 2), ("01", 1, 2, 2), ("02", 2, 3, 2), ("03", 2, 2, 2), ("04", 2, 2, 2)}

    counts = deliveries.count_late_rows(stream(), "t", "3 days", f"{scratch}/late", F.col("month"))
    assert sum(r.rows_received for r in counts.collect()) == 10
    dropped = {r.event_date: r.rows_dropped for r in counts.collect() if r.rows_dropped}
    assert dropped == {(START + dt.timedelta(days=d)).date(): 1 for d in (23, 26)}


def test_many_small_deliveries_take_one_micro_batch(spark, scratch):
    spark.range(40).withColumn("month", F.col("id")).repartition(40, "month").write.parquet(f"{scratch}/in")
    stream = stream_format(spark, "parquet", f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
    deliveries.deliver_checked(stream, [Rule("has_id", "id IS NOT NULL", FAIL)], F.col("month"), 1, f"{scratch}/t")
    report = spark.read.parquet(f"{scratch}/t/report")
    assert (report.count(), report.select("batch").distinct().count()) == (40, 1)


def test_bursts_store_only_the_columns_they_need(spark, scratch):
    land(spark, [(1, 7, -1.0, START, START, "memo")], TRANSACTIONS + ", description string", f"{scratch}/in")
    stream = stream_format(spark, "parquet", f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
    bursts.watch_bursts(stream, f"{scratch}/out")
    assert "description" not in spark.read.parquet(f"{scratch}/out/first").columns
