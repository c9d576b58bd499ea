"""Boundary cases of the cleansing rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.functions import cleanse as R
from carestar.functions.hashing import row_hash

AS_OF = dt.date(2025, 6, 15)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def apply(spark, values, expr, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(expr.alias("o")).collect()]


def test_null_if_future(spark):
    got = apply(spark, [dt.date(2025, 6, 15), dt.date(2025, 6, 16), None], R.null_if_future("c", AS_OF), "date")
    assert got == [dt.date(2025, 6, 15), None, None]


def test_range_and_floor_and_sign(spark):
    assert apply(spark, [49, 50, 250, 251, None], R.null_outside_range("c", 50, 250), "int") == [None, 50, 250, None, None]
    assert apply(spark, [-5, 0, None, 7], R.floor_at_zero("c"), "int") == [0, 0, None, 7]
    assert apply(spark, [-5, None, 3], R.repair_sign("c"), "int") == [5, None, 3]


def test_map_codes_is_untrimmed_and_case_folded(spark):
    codes = {"Single": ["single", "s"], "Married": ["married", "m"], "Divorced": ["divorced", "d"]}
    got = apply(spark, ["M", "SINGLE", "Widowed", " single", None], R.map_codes("c", codes))
    assert got == ["Married", "Single", None, None, None]


def test_relabel_and_allow_list(spark):
    got = apply(spark, ["main hospital", "MAIN HOSPITAL", None], R.relabel("c", {"main hospital": "Main Hospital"}))
    assert got == ["Main Hospital", "MAIN HOSPITAL", None]
    groups = ["O+", "O-", "A+", "A-", "B+", "B-", "AB+", "AB-"]
    assert apply(spark, ["AB-", "ab-", None, "A+ "], R.allow_list("c", groups, "unknown")) == ["AB-", "unknown", "unknown", "unknown"]


def test_flag_conventions(spark):
    vals = ["True", None, "yes", "F", "Yes", "maybe"]
    a = apply(spark, vals, R.normalize_flag("c", R.FOLDED_TRUE, R.FOLDED_FALSE, True, None))
    b = apply(spark, vals, R.normalize_flag("c", R.FOLDED_TRUE, R.FOLDED_FALSE, True, "null"))
    c = apply(spark, vals, R.normalize_flag("c", R.EXACT_TRUE, R.EXACT_FALSE, False, "null"))
    assert a == ["True", None, "True", "False", "True", None]
    assert b == ["True", "null", "True", "False", "True", "null"]
    assert c == ["null", "null", "null", "False", "True", "null"]


def test_phone(spark):
    got = apply(spark, ["000-555-0100", "555-0100", "abc-def-ghij", None], R.validate_phone("c"))
    assert got == ["000-555-0100", None, "abc-def-ghij", None]


def test_schedule_split(spark):
    df = one_col(spark, ["24-7", "24/7", "Tue-Thu 1PM-4PM", "Closed", None])
    days, hours = R.split_schedule("c")
    got = [tuple(r) for r in df.select(days, hours).collect()]
    assert got == [("Sun-Sat", "12AM-11:59PM"), ("Sun-Sat", "12AM-11:59PM"), ("Tue-Thu", "1PM-4PM"),
                   ("Closed", ""), (None, None)]


def test_bmi_band(spark):
    vals = [Decimal("18.4"), Decimal("18.5"), Decimal("24.9"), Decimal("25.0"), Decimal("30.0"), None]
    got = apply(spark, vals, R.bmi_band("c"), "decimal(4,1)")
    assert got == ["Underweight", "Healthy", "Healthy", "Overweight", "Obese", None]


def test_calendar_age_counts_year_boundaries(spark):
    vals = [dt.date(1925, 1, 1), dt.date(1924, 12, 31), dt.date(2024, 12, 31)]
    assert apply(spark, vals, R.calendar_age("c", AS_OF), "date") == [100, 101, 1]


def test_end_date_and_presence(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 22), 1), (dt.date(2024, 2, 22), None)], "s date, w int")
    got = [r[0] for r in df.select(R.derive_end_date("s", "w")).collect()]
    assert got == [dt.date(2024, 2, 29), None]
    assert apply(spark, [None, "None"], R.presence_label("c", "Provided", "Not Provided")) == ["Not Provided", "Provided"]


def test_time_of_day(spark):
    vals = ["08:55", "8:55", "25:55", "noon", "09-15", "23:59:59", "7:05:60", None]
    got = apply(spark, vals, R.time_of_day("c"))
    assert got == ["08:55:00", "08:55:00", None, None, None, "23:59:59", None, None]


def test_batch_day(spark):
    df = spark.createDataFrame([(20240102000,), (20260630003,)], "b bigint")
    assert [r[0] for r in df.select(R.batch_day("b")).collect()] == [dt.date(2024, 1, 2), dt.date(2026, 6, 30)]


def test_row_hash_escapes_separators_and_tokens_nulls(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("", "x")], "p string, q string")
    hashes = [r[0] for r in df.select(row_hash(["p", "q"], "null")).collect()]
    assert len(set(hashes[:2])) == 2
    import hashlib
    assert hashes[0] == hashlib.md5("a\\|b|c".encode()).hexdigest()
    assert hashes[2] == hashlib.md5(b"null|x").hexdigest()
    empty_token = [r[0] for r in df.select(row_hash(["p", "q"], "")).collect()]
    assert empty_token[2] == empty_token[3]


def test_hash_renders_decimals_with_scale(spark):
    df = spark.createDataFrame([(Decimal("5.00"), dt.date(2024, 1, 2), 7)], "m decimal(12,2), d date, i int")
    import hashlib
    got = df.select(row_hash(["m", "d", "i"], "null")).first()[0]
    assert got == hashlib.md5(b"5.00|2024-01-02|7").hexdigest()
    assert df.select(F.col("m").cast("string")).first()[0] == "5.00"
