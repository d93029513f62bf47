"""Exact money arithmetic.

Amounts are stored as doubles.  Each is taken as its exact value in cents
(a ``decimal(18,2)``), so sums do not depend on partition order, and results
are rounded half-up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """The amount as an exact ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum in cents; 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast(MONEY)).cast(MONEY)


def money_sum_where(cond: Column, c) -> Column:
    """Exact sum of the amounts of rows meeting ``cond``; 0.00 if none."""
    return money_sum(F.when(cond, _col(c)))


def half_up_quotient_sql(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero, in integer arithmetic.

    Decimal division would first round to six places and then to the wanted
    places, which can round twice; integral ``div`` rounds exactly once.
    """
    return (f"CASE WHEN ({den}) = 0 THEN NULL WHEN ({num}) >= 0 "
            f"THEN (({num}) * 2 + ({den})) div (({den}) * 2) "
            f"ELSE -((-({num}) * 2 + ({den})) div (({den}) * 2)) END")


def money_avg(c: str) -> Column:
    """Exact mean rounded half-up to 2 places; NULL over no values."""
    return _mean(f"sum(CAST(CAST(`{c}` AS DECIMAL(18,2)) * 100 AS BIGINT))", f"count(`{c}`)")


def money_avg_of_sums(total: str, count: str) -> Column:
    """The mean as ``money_avg`` gives it, from partial sums and their numbers of amounts."""
    return _mean(f"sum(CAST(`{total}` * 100 AS BIGINT))", f"sum(`{count}`)")


def _mean(cents_sql: str, count_sql: str) -> Column:
    return F.expr(f"CAST({half_up_quotient_sql(cents_sql, count_sql)} AS DECIMAL(18,0)) / 100").cast(MONEY)


def round_half_up(c, places: int = 2) -> Column:
    """Half-up rounding of a double through exact decimal arithmetic."""
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")
