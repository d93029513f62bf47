"""PII masks, as Column expressions and as SQL functions.

Each mask returns NULL for NULL input.  Masks do not validate: a value of four
characters or fewer is shown whole by the masks that keep the last four.
Keeping them as expressions (not Python UDFs) lets Catalyst inline them in
whole-stage code generation, in views and in ad-hoc SQL alike.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import email_domain

# Mask prefixes, as shown in front of the kept characters.
SSN_PREFIX = "XXX-XX-"
PHONE_PREFIX = "(***) ***-"
ACCOUNT_PREFIX = "********"
EMAIL_INFIX = "***@"
# A leading house number and the whitespace after it.
HOUSE_NUMBER_PATTERN = r"^[0-9]+\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_ssn(c) -> Column:
    """``XXX-XX-`` and the last 4 characters."""
    return F.concat(F.lit(SSN_PREFIX), F.right(_col(c), F.lit(4)))


def mask_phone(c) -> Column:
    """``(***) ***-`` and the last 4 characters."""
    return F.concat(F.lit(PHONE_PREFIX), F.right(_col(c), F.lit(4)))


def mask_account(c) -> Column:
    """Eight asterisks and the last 4 characters."""
    return F.concat(F.lit(ACCOUNT_PREFIX), F.right(_col(c), F.lit(4)))


def mask_email(c) -> Column:
    """First 2 characters, ``***@``, then the domain; NULL without '@'."""
    e = _col(c)
    return F.concat(F.left(e, F.lit(2)), F.lit(EMAIL_INFIX), email_domain(e))


def mask_address(c) -> Column:
    """Drop a leading run of digits and the whitespace after it."""
    return F.regexp_replace(_col(c), HOUSE_NUMBER_PATTERN, "")


# SQL bodies of the five catalog functions, in the order they are registered.
MASK_FUNCTIONS_SQL = {
    "mask_ssn": "concat('XXX-XX-', right(x, 4))",
    "mask_email": "concat(left(x, 2), '***@', get(split(x, '@'), 1))",
    "mask_phone": "concat('(***) ***-', right(x, 4))",
    "mask_account": "concat('********', right(x, 4))",
    "mask_address": "regexp_replace(x, '^[0-9]+\\\\s+', '')",
}


def register_mask_functions(spark: SparkSession, schema: str | None = None,
                            temporary: bool = False) -> list[str]:
    """Create the five masks as SQL scalar functions and return their names.

    Persistent functions (the default) can be used by stored views; temporary
    ones live for the session only.
    """
    names = []
    for name, body in MASK_FUNCTIONS_SQL.items():
        qualified = f"{schema}.{name}" if schema and not temporary else name
        kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
        spark.sql(
            f"CREATE OR REPLACE {kind} {qualified}(x STRING) RETURNS STRING "
            f"RETURN {body}")
        names.append(qualified)
    return names
