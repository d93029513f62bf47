"""Text normalisation used by every cleaning step.

Trimming removes leading and trailing U+0020 spaces only: tabs and no-break
spaces are data and stay.  Case mapping is Spark's Unicode upper/lower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a merchant that is missing or blank.
UNKNOWN = "UNKNOWN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def clean_upper(c) -> Column:
    """Trimmed and upper-cased."""
    return F.upper(trim_spaces(c))


def clean_lower(c) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(trim_spaces(c))


def blank_to_default(c, default: str = UNKNOWN) -> Column:
    """``default`` when NULL or empty after trimming, else trimmed and upper-cased."""
    cleaned = clean_upper(c)
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(default))


def full_name(first, last) -> Column:
    """First and last name joined by one space, skipping NULLs ('' if both NULL)."""
    return F.concat_ws(" ", _col(first), _col(last))


def email_domain(email) -> Column:
    """Text after the first '@' up to the next '@' or the end; NULL without '@'."""
    return F.get(F.split(_col(email), "@"), 1)


def is_blank(c) -> Column:
    """NULL, or empty after trimming spaces."""
    return _col(c).isNull() | (trim_spaces(c) == F.lit(""))
