"""Keyed change operators: upserts, merges with delete, CDC type 1 and 2, history.

All of them are expressed as aggregates and joins, so Spark partitions the
work by key:

* "latest change per key" is a ``max_by`` aggregate over a struct, combined
  on the map side, so a key with many changes never becomes a hot partition;
* upserts join the target to the batch of winners (batch-sized), keeping
  the target's row multiplicity the way a SQL ``MERGE`` does;
* type-2 history orders each key's changes with window functions and only
  needs one key's changes at a time.

Sequence ties are broken by a caller-supplied column; exact copies count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A source batch holds two rows with one non-NULL key and no sequence column."""


def _all_keys_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _key_match(left: str, right: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when two rows share one non-NULL key."""
    dupes = (df.filter(_all_keys_not_null(keys)).groupBy(*keys).count()
             .filter(F.col("count") > 1).limit(1).count())
    if dupes:
        raise DuplicateKeyError(f"source has repeated keys {keys} and no sequence column")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per non-NULL key: the row greatest in ``order`` (compared left to right)."""
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    # the keys stay those of the grouping, so that a join on them needs no other shuffle
    return (df.filter(_all_keys_not_null(keys)).groupBy(*keys)
            .agg(F.max_by(F.struct(*(rest or keys)), rank).alias("__row"))
            .select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns]))


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           sequence: str | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Per non-NULL key the winning source row replaces every target row with
    that key, winners matching no target row are inserted, and rows with a
    NULL key never match and are inserted on every load.  Other target rows
    stay.  The winner is the latest by ``sequence``, else the greatest by
    ``order_by``; with neither, the source keys must be unique.
    """
    source = source.select(*target.columns)
    if sequence is not None:
        winners = latest_per_key(source, keys, [sequence])
    elif order_by:
        winners = latest_per_key(source, keys, order_by)
    else:
        assert_unique_keys(source, keys)
        winners = source.filter(_all_keys_not_null(keys))
    null_keyed = source.filter(~_all_keys_not_null(keys))
    # rows without a key match nothing; in the join they would all meet in one task
    unkeyed = target.filter(~_all_keys_not_null(keys))
    t, w = target.filter(_all_keys_not_null(keys)).alias("t"), winners.alias("w")
    matched_flag = F.col(f"w.{keys[0]}").isNotNull()
    updated = t.join(w, _key_match("t", "w", keys), "left").select(*[
        F.when(matched_flag, F.col(f"w.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        for c in target.columns])
    inserted = w.join(t.select(*keys).alias("t"), _key_match("w", "t", keys), "left_anti")
    return (updated.unionByName(inserted.select(*target.columns))
            .unionByName(unkeyed).unionByName(null_keyed))


def merge_with_delete(target: DataFrame, source: DataFrame, keys: list[str],
                      delete_when: Column, columns: list[str]) -> DataFrame:
    """Delete matched rows flagged by ``delete_when``, update other matches, insert the rest.

    ``source`` must hold at most one row per key (see ``latest_per_key``);
    unmatched rows flagged for deletion are ignored.
    """
    flagged = source.withColumn("__delete", F.coalesce(delete_when, F.lit(False)))
    kept = target.alias("t").join(flagged.select(*keys).alias("s"), _key_match("t", "s", keys),
                                  "left_anti")
    upserts = flagged.filter(~F.col("__delete")).select(*columns)
    return kept.select(*columns).unionByName(upserts)


def counted_changes(feed: DataFrame, key: str, sequence: str, tiebreak: str) -> DataFrame:
    """The changes that count: copies once, and per (key, sequence) the greatest tiebreak."""
    cols = feed.columns
    return (feed.groupBy(key, sequence)
            .agg(F.max_by(F.struct(*cols), F.col(tiebreak)).alias("__row"))
            .select("__row.*"))


def scd1_state(feed: DataFrame, key: str, sequence: str, tiebreak: str) -> DataFrame:
    """Latest counted change per key, deletes included (tombstones).

    Applying batches one after another through this function in any order,
    or replaying one, gives the same state: "latest by (sequence, tiebreak)"
    is associative, commutative and idempotent.
    """
    return latest_per_key(feed, [key], [sequence, tiebreak])


def scd1_current(state: DataFrame, is_delete: Column, columns: list[str]) -> DataFrame:
    """Live rows of a type-1 state: keys whose last change is not a delete."""
    return state.filter(~F.coalesce(is_delete, F.lit(False))).select(*columns)


def scd2_history(feed: DataFrame, key: str, sequence: str, tiebreak: str, tracked: list[str],
                 untracked: list[str], is_delete: Column,
                 start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Type-2 history: one row per version with half-open validity ``[start, end)``.

    A change opens a version when none is open or a tracked value differs
    (null-safe) from the open version; otherwise it overwrites the untracked
    values in place.  A delete closes the open version.  The result depends
    only on the set of changes, not on the order in which they arrived.
    """
    counted = counted_changes(feed, key, sequence, tiebreak).withColumn(
        "__del", F.coalesce(is_delete, F.lit(False)))
    by_key = Window.partitionBy(key).orderBy(sequence)
    prev_del = F.lag("__del").over(by_key)
    same_tracked = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in tracked])
    opens = ~F.col("__del") & (prev_del.isNull() | prev_del | ~same_tracked)
    marked = counted.withColumn("__boundary", (opens | F.col("__del")).cast("int"))
    grouped = marked.withColumn(
        "__group", F.sum("__boundary").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    versions = (grouped.groupBy(key, "__group")
                .agg(F.min_by(F.struct(*tracked, "__del"), F.col(sequence)).alias("__first"),
                     F.max_by(F.struct(*untracked), F.col(sequence)).alias("__last"),
                     F.min(sequence).alias(start)))
    by_group = Window.partitionBy(key).orderBy("__group")
    versions = versions.withColumn(end, F.lead(start).over(by_group))
    return (versions.filter(~F.col("__first.__del"))
            .select(key, *[F.col(f"__first.{c}").alias(c) for c in tracked],
                    *[F.col(f"__last.{c}").alias(c) for c in untracked], start, end))


def scd2_refresh(history: DataFrame, change_log: DataFrame, new_changes: DataFrame, key: str,
                 **scd2_args) -> tuple[DataFrame, DataFrame]:
    """Apply a batch to a type-2 history, rebuilding only the keys it touches.

    Returns ``(history, change_log)`` after the batch.  Keys absent from the
    batch keep their versions untouched; touched keys are rebuilt from the
    retained change log, so a late change splits versions correctly.
    """
    log = change_log.unionByName(new_changes)
    touched = new_changes.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    rebuilt = scd2_history(log.join(touched, key, "left_semi"), key, **scd2_args)
    return untouched.unionByName(rebuilt.select(*history.columns)), log


def snapshot_as_of(history: DataFrame, t: Column, start: str = "__START_AT",
                   end: str = "__END_AT") -> DataFrame:
    """Versions valid at ``t``: start <= t and (end NULL or end > t)."""
    return history.filter((F.col(start) <= t) & (F.col(end).isNull() | (F.col(end) > t)))


def restore_as_of(history: DataFrame, key: str, values: list[str], t: Column, restore_at: Column,
                  start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Roll a type-2 history back to its state at ``t`` by appending versions.

    Per key whose state at ``t`` differs (null-safe, over ``values``) from
    its open version: the open version is closed at ``restore_at``, and if
    the key existed at ``t`` a copy of that state opens at ``restore_at``.
    No existing version is lost.
    """
    snap = snapshot_as_of(history, t, start, end).select(key, *values).alias("s")
    current = history.filter(F.col(end).isNull()).select(key, *values).alias("o")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}")) for c in values])
    cmp = snap.join(current, F.col(f"s.{key}") == F.col(f"o.{key}"), "full_outer")
    changed = cmp.filter(~(F.col(f"s.{key}").isNotNull() & F.col(f"o.{key}").isNotNull() & same)) \
        .select(F.coalesce(F.col(f"s.{key}"), F.col(f"o.{key}")).alias("__changed"))
    is_open = F.col(end).isNull()
    flagged = history.join(changed, F.col(key) == F.col("__changed"), "left")
    kept = flagged.select(
        *[c for c in history.columns if c != end],
        F.when(is_open & F.col("__changed").isNotNull(), restore_at).otherwise(F.col(end)).alias(end))
    reopened = (snap.join(changed, F.col(f"s.{key}") == F.col("__changed"), "left_semi")
                .select(key, *values)
                .withColumns({start: restore_at, end: F.lit(None).cast("timestamp")}))
    return kept.select(*history.columns).unionByName(reopened.select(*history.columns))


def keyed_diff(source: DataFrame, clone: DataFrame, key: str) -> DataFrame:
    """Per key that differs: INSERT (source only), DELETE (clone only) or UPDATE.

    Rows are compared over all columns, null-safe, through a full outer join
    on the key.
    """
    cols = [c for c in source.columns if c != key]
    s, c = source.alias("s"), clone.alias("c")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{x}").eqNullSafe(F.col(f"c.{x}")) for x in cols],
                  F.lit(True))
    joined = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "full_outer")
    change = (F.when(F.col(f"c.{key}").isNull(), F.lit("INSERT"))
              .when(F.col(f"s.{key}").isNull(), F.lit("DELETE"))
              .when(~same, F.lit("UPDATE")))
    return (joined.select(F.coalesce(F.col(f"s.{key}"), F.col(f"c.{key}")).alias(key),
                          change.alias("change"))
            .filter(F.col("change").isNotNull()))


def apply_diff(clone: DataFrame, source: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """The clone after applying a keyed diff: only changed keys move."""
    changed = diff.select(F.col(key).alias("__k"))
    stay = clone.join(changed, F.col(key) == F.col("__k"), "left_anti")
    moved = source.join(diff.filter(F.col("change") != "DELETE").select(F.col(key).alias("__k")),
                        F.col(key) == F.col("__k"), "left_semi")
    return stay.unionByName(moved)
