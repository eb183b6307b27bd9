import datetime as dt

from pyspark.sql import functions as F

from straddlekit.functions.calendar import (
    parse_decimal,
    parse_dotted_date,
    parse_us_date,
    parse_year_month,
    week_bucket,
)


def test_week_bucket_counts_seven_day_blocks_from_january_first(spark):
    days = ["2021-01-01", "2021-01-07", "2021-01-08", "2021-12-31", "2024-12-30"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(week_bucket(F.to_date("d")).alias("w"))
    assert [r.w for r in df.collect()] == [1, 1, 2, 53, 53]


def test_us_dates_accept_one_or_two_digits_and_reject_the_rest(spark):
    rows = [("01/02/1995",), ("1/2/1995",), ("12/31/2023",), ("02/30/2020",), ("1995-01-02",), (" 01/02/1995",), (None,)]
    got = [r.d for r in spark.createDataFrame(rows, "t string").select(parse_us_date("t").alias("d")).collect()]
    assert got == [dt.date(1995, 1, 2), dt.date(1995, 1, 2), dt.date(2023, 12, 31), None, None, None, None]


def test_dotted_dates_are_trimmed(spark):
    rows = [(" 19.12.2012  ",), ("6.01.2016",), ("06.1.2016",), ("32.01.2016",), ("2016.01.06",)]
    got = [r.d for r in spark.createDataFrame(rows, "t string").select(parse_dotted_date("t").alias("d")).collect()]
    assert got == [dt.date(2012, 12, 19), dt.date(2016, 1, 6), dt.date(2016, 1, 6), None, None]


def test_year_month_keeps_only_monthly_rows(spark):
    rows = [("192607",), ("  202312",), ("  1927",), ("202313",), ("Annual Factors: January-December",), (None,)]
    got = [r.d for r in spark.createDataFrame(rows, "t string").select(parse_year_month("t").alias("d")).collect()]
    assert got == [dt.date(1926, 7, 15), dt.date(2023, 12, 15), None, None, None, None]


def test_decimal_text_rejects_codes_and_words(spark):
    rows = [("0.012345",), (" -0.5 ",), ("C",), ("B",), ("",), (None,), ("NaN",), ("1e-3",), (".5",)]
    got = [r.x for r in spark.createDataFrame(rows, "t string").select(parse_decimal("t").alias("x")).collect()]
    assert got == [0.012345, -0.5, None, None, None, None, None, 0.001, 0.5]
