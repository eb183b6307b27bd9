import datetime as dt

from straddlekit.operators import market


def test_mid_month_sample_prefers_the_earlier_of_two_equal_distances(spark):
    rows = [("x", dt.date(2021, 3, 14), 1.0), ("x", dt.date(2021, 3, 16), 2.0), ("x", dt.date(2021, 4, 1), 3.0)]
    df = spark.createDataFrame(rows, "series string, date date, level double")
    out = {r.date: r for r in market.mid_month_samples(df).collect()}
    assert out[dt.date(2021, 3, 15)].source_date == dt.date(2021, 3, 14)
    assert out[dt.date(2021, 3, 15)].level == 1.0
    assert out[dt.date(2021, 4, 15)].source_date == dt.date(2021, 4, 1)


def test_monthly_rf_is_a_fraction_of_monthly_rows_only(spark):
    rows = [("192607", 1.0, 0.0, 0.0, 0.29), ("  1927", 1.0, 0.0, 0.0, 5.28), ("Title", None, None, None, None)]
    df = spark.createDataFrame(rows, "period string, mkt_rf double, smb double, hml double, rf double")
    out = market.monthly_rf(df).collect()
    assert [(r.date, round(r.rf, 6)) for r in out] == [(dt.date(1926, 7, 15), 0.0029)]


def test_unmatched_strategy_months_keep_null_factors(spark):
    strategy = spark.createDataFrame([(dt.date(1990, 1, 15), 0.1, None)], "date date, value double, return double")
    idx = spark.createDataFrame([(dt.date(2000, 1, 14), 100.0)], "date date, sp500 double")
    vix = spark.createDataFrame([("01/14/2000", 1.0, 1.0, 1.0, 20.0)], "DATE string, OPEN double, HIGH double, LOW double, CLOSE double")
    zz = spark.createDataFrame([("14.01.2000", 5.0)], "date string, zz double")
    ff = spark.createDataFrame([("200001", 1.0, 0.0, 0.0, 0.5)], "period string, mkt_rf double, smb double, hml double, rf double")
    out = market.monthly_factor_panel(strategy, idx, vix, zz, ff).collect()
    assert len(out) == 1 and out[0].vix is None and out[0].rf is None and out[0].value == 0.1
