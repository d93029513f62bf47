"""Change-data jobs over the customer change feed.

The feed arrives in weekly delivery batches; a change's sequence is
``changed_at``, ties are broken by the greater ``change_id``, and exact
copies count once.  State (type-1 current rows, type-2 history and the
retained change log) is stored between runs under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import timestamp_literal
from strata.operators import changes
from strata.session import ensure_utc, new_work_dir
from strata.sources.catalog import TableStore, shared_store
from strata.sources.tables import read_table, replace_table

KEY, SEQUENCE, TIEBREAK = "customer_id", "changed_at", "change_id"
CONTACT_COLUMNS = ["email", "phone", "address", "city", "state", "segment"]
TRACKED = ["address", "city", "state"]
UNTRACKED = ["email", "phone", "segment"]
HISTORY_COLUMNS = [KEY, "email", "phone", "address", "city", "state", "segment",
                   "__START_AT", "__END_AT"]
# Restore point and restore time of the history roll-back report.
SNAPSHOT_AT = "2024-07-01 00:00:00"
RESTORED_AT = "2025-01-01 00:00:00"


def is_delete() -> F.Column:
    return F.col("operation") == F.lit("DELETE")


def batch_waves(feed: DataFrame, batch_col: str = "batch_id") -> list[DataFrame]:
    """Split the feed into two delivery waves at the median batch id."""
    bounds = feed.agg(F.min(batch_col).alias("lo"), F.max(batch_col).alias("hi")).first()
    if bounds["lo"] is None:
        return [feed]
    mid = (bounds["lo"] + bounds["hi"]) // 2
    return [feed.filter(F.col(batch_col) <= mid), feed.filter(F.col(batch_col) > mid)]


def scd2_history(feed: DataFrame, tracked: list[str] = TRACKED) -> DataFrame:
    untracked = [c for c in CONTACT_COLUMNS if c not in tracked]
    return changes.scd2_history(feed, KEY, SEQUENCE, TIEBREAK, tracked, untracked, is_delete()) \
        .select(*HISTORY_COLUMNS)


def retrack_history(store: TableStore, tracked: list[str]) -> DataFrame:
    """Replace the stored history as if ``tracked`` had always been its tracked columns.

    The retained change log, which stays as it is, has every change needed for that.
    """
    return store.write("customer_history", scd2_history(store.read("customer_changes"), tracked), keep_replaced=False)


def segment_migration(feed: DataFrame) -> DataFrame:
    """Customers moving between service segments, per month of the move."""
    rows = (feed.distinct()
            .filter(~F.coalesce(is_delete(), F.lit(False)) & F.col("segment").isNotNull()))
    w = Window.partitionBy(KEY).orderBy(SEQUENCE, TIEBREAK)
    moves = (rows.withColumn("from_segment", F.lag("segment").over(w))
             .filter(F.col("from_segment").isNotNull() & (F.col("from_segment") != F.col("segment"))))
    return (moves.groupBy(F.date_format(SEQUENCE, "yyyy-MM").alias("month"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("moves")))


def incremental_dedup_sync(target: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert the latest change per key beyond the target's cursor into the target.

    The cursor (greatest ``changed_at`` in the target) joins in as a one-row
    aggregate, so nothing is collected to the driver.
    """
    cursor = target.agg(F.max(SEQUENCE).alias("__cursor"))
    fresh = (feed.crossJoin(F.broadcast(cursor))
             .filter(F.col("__cursor").isNull() | (F.col(SEQUENCE) > F.col("__cursor")))
             .select(*columns))
    winners = changes.latest_per_key(fresh, [KEY], [SEQUENCE, TIEBREAK])
    kept = target.select(*columns).join(winners.select(F.col(KEY).alias("__k")),
                                        F.col(KEY) == F.col("__k"), "left_anti")
    return kept.unionByName(winners)


# ---- jobs over a feed folder -------------------------------------------------

def cdc_scd1_job(spark: SparkSession, base: str) -> DataFrame:
    """Type-1 state applied in two delivery waves, the second one replayed."""
    ensure_utc(spark)
    work = new_work_dir(spark, "scd1")
    feed = read_table(spark, base, "customer_updates")
    waves = batch_waves(feed)
    state = replace_table(changes.scd1_state(waves[0], KEY, SEQUENCE, TIEBREAK), f"{work}/state-1")
    # the later wave is applied twice: a replayed delivery must change nothing
    for run, wave in enumerate(waves[1:] * 2, start=2):
        merged = changes.scd1_state(state.unionByName(wave), KEY, SEQUENCE, TIEBREAK)
        state = replace_table(merged, f"{work}/state-{run}")
    return changes.scd1_current(state, is_delete(), [KEY] + CONTACT_COLUMNS)


def cdc_scd2_job(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history built in two waves; the second rebuilds only touched keys."""
    ensure_utc(spark)
    work = new_work_dir(spark, "scd2")
    feed = read_table(spark, base, "customer_updates")
    waves = batch_waves(feed)
    log = replace_table(waves[0], f"{work}/log-1")
    history = replace_table(scd2_history(log), f"{work}/history-1")
    for run, wave in enumerate(waves[1:], start=2):
        history, log = changes.scd2_refresh(
            history, log, wave, KEY, sequence=SEQUENCE, tiebreak=TIEBREAK, tracked=TRACKED,
            untracked=UNTRACKED, is_delete=is_delete())
        log = replace_table(log, f"{work}/log-{run}")
        history = replace_table(history, f"{work}/history-{run}")
    return history


def snapshot_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    history = scd2_history(read_table(spark, base, "customer_updates"))
    return changes.snapshot_as_of(history, timestamp_literal(SNAPSHOT_AT)).select(
        KEY, *CONTACT_COLUMNS)


def restore_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    history = scd2_history(read_table(spark, base, "customer_updates"))
    restored = changes.restore_as_of(history, KEY, CONTACT_COLUMNS, timestamp_literal(SNAPSHOT_AT),
                                     timestamp_literal(RESTORED_AT))
    return restored.select(*HISTORY_COLUMNS)


def merge_with_delete_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest change per customer merged into the stored customer contact table, in its place."""
    ensure_utc(spark)
    cols = [KEY, "email", "phone", "address", "city", "state"]
    store = shared_store(spark, "silver")
    target = store.write("customer_contacts", read_table(spark, base, "customers").select(*cols))
    feed = read_table(spark, base, "customer_updates")
    latest = changes.latest_per_key(feed, [KEY], [SEQUENCE, TIEBREAK])
    merged = changes.merge_with_delete(target, latest, [KEY], is_delete(), cols)
    return store.write("customer_contacts", merged)


def scd2_tracked_columns_change_job(spark: SparkSession, base: str) -> DataFrame:
    """A history that tracked addresses, rebuilt to track the service segment alone."""
    ensure_utc(spark)
    store = shared_store(spark, "silver")
    log = store.write("customer_changes", read_table(spark, base, "customer_updates"))
    store.write("customer_history", scd2_history(log))
    return retrack_history(store, ["segment"])


def segment_migration_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return segment_migration(read_table(spark, base, "customer_updates"))


# ---- reference SQL (DuckDB dialect) ----------------------------------------

_COUNTED_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM customer_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
"""

CDC_SCD1_SQL = f"""
SELECT customer_id, email, phone, address, city, state, segment FROM ({_COUNTED_SQL})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND operation <> 'DELETE'
"""

CDC_SCD2_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
m AS (
  SELECT *, operation = 'DELETE' AS del,
         lag(operation = 'DELETE') OVER w AS prev_del,
         (address IS NOT DISTINCT FROM lag(address) OVER w)
           AND (city IS NOT DISTINCT FROM lag(city) OVER w)
           AND (state IS NOT DISTINCT FROM lag(state) OVER w) AS same_tracked
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)),
b AS (
  SELECT *, sum(CASE WHEN del OR prev_del IS NULL OR prev_del OR NOT same_tracked THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY changed_at ROWS UNBOUNDED PRECEDING) AS grp
  FROM m),
v AS (
  SELECT customer_id, grp, arg_min(del, changed_at) AS first_del,
         arg_min(address, changed_at) AS address, arg_min(city, changed_at) AS city,
         arg_min(state, changed_at) AS state, arg_max(email, changed_at) AS email,
         arg_max(phone, changed_at) AS phone, arg_max(segment, changed_at) AS segment,
         min(changed_at) AS start_at
  FROM b GROUP BY customer_id, grp)
SELECT customer_id, email, phone, address, city, state, segment, start_at AS __START_AT,
       lead(start_at) OVER (PARTITION BY customer_id ORDER BY grp) AS __END_AT
FROM v QUALIFY NOT first_del
"""

SCD2_TRACKED_COLUMNS_CHANGE_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
m AS (
  SELECT *, operation = 'DELETE' AS del, lag(operation = 'DELETE') OVER w AS prev_del,
         segment IS NOT DISTINCT FROM lag(segment) OVER w AS same_segment
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)),
b AS (
  SELECT *, sum(CASE WHEN del OR prev_del IS NULL OR prev_del OR NOT same_segment THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY changed_at ROWS UNBOUNDED PRECEDING) AS grp
  FROM m),
l AS (
  SELECT *, min(changed_at) OVER g AS start_at FROM b WINDOW g AS (PARTITION BY customer_id, grp)
  QUALIFY row_number() OVER (PARTITION BY customer_id, grp ORDER BY changed_at DESC) = 1),
v AS (SELECT *, lead(start_at) OVER (PARTITION BY customer_id ORDER BY grp) AS end_at FROM l)
SELECT customer_id, email, phone, address, city, state, segment, start_at AS __START_AT, end_at AS __END_AT
FROM v WHERE NOT del
"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT customer_id, email, phone, address, city, state, segment FROM ({CDC_SCD2_SQL})
WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

MERGE_WITH_DELETE_SQL = """
WITH l AS (SELECT * FROM customer_updates
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT customer_id, email, phone, address, city, state FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.customer_id = c.customer_id)
UNION ALL
SELECT customer_id, email, phone, address, city, state FROM l WHERE operation <> 'DELETE'
"""

SEGMENT_MIGRATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM customer_updates WHERE operation <> 'DELETE' AND segment IS NOT NULL),
m AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS from_segment FROM r)
SELECT strftime(changed_at, '%Y-%m') AS month, from_segment, segment AS to_segment, count(*) AS moves
FROM m WHERE from_segment IS NOT NULL AND from_segment <> segment GROUP BY ALL
"""
