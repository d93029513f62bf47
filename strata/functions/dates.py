"""Time parsing and calendar arithmetic.

Event times arrive as ISO text.  Parsing never fails a job: anything that is
not ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` (after trimming spaces)
becomes NULL.  The text is read as UTC whatever the session time zone, by
parsing it with an explicit ``Z`` offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import trim_spaces

# Accepted event-time layouts, tried in order.
EVENT_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """ISO text to a UTC timestamp; NULL for any other text.

    The separator at position 11 picks the one layout to try, so each row is
    parsed once.
    """
    trimmed = trim_spaces(c)
    text = F.concat(trimmed, F.lit("Z"))
    with_t, with_space = (F.try_to_timestamp(text, F.lit(fmt + "X")) for fmt in EVENT_TIME_FORMATS)
    return F.when(F.substring(trimmed, 11, 1) == F.lit("T"), with_t).otherwise(with_space)


def year_month(ts) -> Column:
    """``yyyy-MM`` bucket of a timestamp (session time zone, pinned to UTC by the jobs)."""
    return F.date_format(_col(ts), "yyyy-MM")


def as_date_literal(as_of) -> Column:
    """A date literal from a date, ISO text or None (today)."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(str(as_of)))


def days_between(end, start) -> Column:
    """Calendar days from ``start`` to ``end``; time of day is ignored."""
    return F.datediff(_col(end), _col(start))


def age_years(date_of_birth, as_of) -> Column:
    """Days since birth divided by 365.25, floored, as int (not calendar age)."""
    return F.floor(F.datediff(as_date_literal(as_of), _col(date_of_birth)) / F.lit(365.25)).cast("int")


def timestamp_literal(value) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value)))
