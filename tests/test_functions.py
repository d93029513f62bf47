import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import masking
from strata.functions.dates import age_years, parse_event_time
from strata.functions.money import money_avg, money_sum
from strata.functions.text import blank_to_default, email_domain, full_name


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_mask_examples(spark):
    # made-up personal data, for the test only
    assert one(spark, masking.mask_ssn("v"), "537-64-2918") == "XXX-XX-2918"
    assert one(spark, masking.mask_email("v"), "petra@mail.example") == "pe***@mail.example"
    assert one(spark, masking.mask_phone("v"), "(312) 555-0148") == "(***) ***-0148"
    assert one(spark, masking.mask_account("v"), "905511778834") == "********8834"
    assert one(spark, masking.mask_address("v"), "77 Larch Rd") == "Larch Rd"


def test_masks_keep_null_and_short_values(spark):
    for fn in (masking.mask_ssn, masking.mask_email, masking.mask_phone, masking.mask_address):
        assert one(spark, fn("v"), None) is None
    assert one(spark, masking.mask_phone("v"), "123") == "(***) ***-123"
    assert one(spark, masking.mask_email("v"), "nobody") is None
    assert one(spark, masking.mask_email("v"), "a@b@c") == "a@***@b"
    assert one(spark, masking.mask_address("v"), "12North St") == "12North St"
    assert one(spark, masking.mask_address("v"), "North Loop") == "North Loop"


def test_sql_mask_functions_match_columns(spark):
    names = masking.register_mask_functions(spark, temporary=True)
    assert names == list(masking.MASK_FUNCTIONS_SQL)
    row = spark.sql("SELECT mask_ssn('537-64-2918') a, mask_email('petra@mail.example') b, "
                    "mask_phone('(312) 555-0148') c, mask_account('905511778834') d, "
                    "mask_address('77 Larch Rd') e").first()
    assert tuple(row) == ("XXX-XX-2918", "pe***@mail.example", "(***) ***-0148", "********8834", "Larch Rd")


def test_blank_to_default(spark):
    values = [None, "", "   ", "  shop "]
    got = [one(spark, blank_to_default("v"), v) for v in values]
    assert got == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "SHOP"]
    assert one(spark, blank_to_default("v"), "\t") == "\t"  # tabs are data


def test_email_domain_and_full_name(spark):
    assert one(spark, email_domain("v"), "nobody") is None
    assert one(spark, email_domain("v"), "a@b@c") == "b"
    assert one(spark, email_domain("v"), "a@") == ""
    df = spark.createDataFrame([(None, None), ("A", None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["", "A", "A B"]


def test_age_is_not_calendar_age(spark):
    assert one(spark, age_years("v", "2002-03-01"), dt.date(2001, 3, 1), "v date") == 0
    assert one(spark, age_years("v", "2025-01-01"), dt.date(2030, 1, 1), "v date") == -5


def test_parse_event_time(spark):
    rows = ["2023-01-05T10:11:12", " 2023-01-05 10:11:12 ", "2023-02-30T00:00:00", "",
            "N/A", "31/12/2024 10:00", "2024-13-45T10:00:00", None]
    got = [one(spark, parse_event_time("v"), r) for r in rows]
    assert got[:2] == [dt.datetime(2023, 1, 5, 10, 11, 12)] * 2
    assert got[2:] == [None] * 6


def test_money_is_exact(spark):
    df = spark.createDataFrame([(10.0,), (-4.0,), (0.0,), (None,)], "a double")
    row = df.agg(money_sum("a").alias("s"), money_avg("a").alias("m")).first()
    assert row["s"] == Decimal("6.00") and row["m"] == Decimal("2.00")
    halves = spark.createDataFrame([(0.01,), (0.02,)], "a double")
    assert halves.agg(money_avg("a")).first()[0] == Decimal("0.02")  # 0.015 rounds up
    negative = spark.createDataFrame([(-0.01,), (-0.02,)], "a double")
    assert negative.agg(money_avg("a")).first()[0] == Decimal("-0.02")
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(money_sum("a"), money_avg("a")).first()[:] == (Decimal("0.00"), None)
