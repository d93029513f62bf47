"""Joins of a large fact to keyed lookup tables.

``lookup_join`` picks the strategy from measured sizes instead of trusting
estimates: a lookup side with a proven small size is broadcast; otherwise the
join shuffles, and keys that hold a large share of the fact rows (one account
may carry a tenth of all transactions) are dealt to several tasks, each with
its own copy of the key's lookup rows.  Fact rows without a key match nothing
and are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_work_dir
from strata.sources.tables import replace_table

# Broadcast only lookup sides whose measured size is under these bounds.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# A key holding more fact rows than this is dealt to several tasks.
HOT_KEY_ROWS = 1_000_000


def estimated_row_bytes(schema: T.StructType) -> int:
    """A conservative width estimate of one row, from its schema."""
    width = 16
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            width += 48
        elif isinstance(dtype, T.DecimalType):
            width += 16
        else:
            width += 8
    return width


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is provably small enough to broadcast (counts its rows)."""
    limit = min(max_rows, max_bytes // estimated_row_bytes(df.schema))
    return df.limit(limit + 1).count() <= limit


def hot_keys(fact: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """(__hot_key, __parts) of the keys with more than ``rows_per_task`` rows, counted once and stored.

    Should they be too many to broadcast, only the hottest are listed.
    """
    counts = (fact.groupBy(F.col(key).alias("__hot_key")).count()
              .filter(F.col("__hot_key").isNotNull() & (F.col("count") > rows_per_task)))
    hot = replace_table(counts, new_work_dir(fact.sparkSession, "hot-keys"))
    least = rows_per_task
    while not fits_broadcast(hot):
        least *= 10
        hot = hot.filter(F.col("count") > least)
    return hot.select("__hot_key", F.ceil(F.col("count") / rows_per_task).cast("long").alias("__parts"))


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                how: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``fact_key = lookup_key`` (names must differ).

    ``how`` is ``left`` or ``inner``.  The result equals the plain equi-join.
    """
    if fact_key == lookup_key:
        raise ValueError("fact_key and lookup_key must have different names")
    cond = F.col(fact_key) == F.col(lookup_key)
    if fits_broadcast(lookup, max_rows=max_broadcast_rows):
        return fact.join(F.broadcast(lookup), cond, how)

    hot = F.broadcast(hot_keys(fact, fact_key, hot_key_rows))
    spread = F.xxhash64(*fact.columns)
    fact_part = (F.when(F.col(fact_key).isNull(), spread)
                 .otherwise(F.coalesce(F.pmod(spread, F.col("__parts")), F.lit(0))))
    dealt = (fact.join(hot, F.col(fact_key) == F.col("__hot_key"), "left")
             .withColumn("__fact_part", fact_part).drop("__hot_key", "__parts"))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1)
    copies = (lookup.join(hot, F.col(lookup_key) == F.col("__hot_key"), "left")
              .withColumn("__lookup_part", F.explode(parts)).drop("__hot_key", "__parts"))
    return (dealt.join(copies, cond & (F.col("__fact_part") == F.col("__lookup_part")), how)
            .drop("__fact_part", "__lookup_part"))
