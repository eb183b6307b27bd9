import datetime as dt

import pytest
from pyspark.sql import functions as F

from straddlekit.functions.stats import stars, t_two_sided_p
from straddlekit.operators import performance, regression


def test_performance_metrics_exact_case(spark):
    rows = [(dt.date(2021, m, 15), r, 0.01) for m, r in enumerate([-0.1, 0.2, -0.05, 0.1], start=1)]
    df = spark.createDataFrame(rows, "date date, r double, rf double").withColumn("series", F.lit("s"))
    m = performance.performance_metrics(df, ["series"]).first()
    assert m.n == 4
    assert m.annualized_return == pytest.approx(0.437541, abs=1e-6)
    assert m.annualized_stddev == pytest.approx(0.476970, abs=1e-6)
    assert m.max_drawdown == pytest.approx(0.1, abs=1e-12)
    assert m.sharpe == pytest.approx(0.582495, abs=1e-6)
    # The mean excess return is 0.0275 a month.
    plain = performance.performance_metrics(df, ["series"], geometric=False).first()
    assert plain.sharpe == pytest.approx(12 * 0.0275 / m.annualized_stddev, abs=1e-12)


def test_negative_wealth_under_fractional_power_is_null(spark):
    # Five months: the product is negative and 12 / 5 is not a whole power.
    rows = [(dt.date(2021, m, 15), r, None) for m, r in enumerate([-1.5, 0.1, 0.1, 0.0, 0.2], start=1)]
    df = spark.createDataFrame(rows, "date date, r double, rf double").withColumn("series", F.lit("s"))
    m = performance.performance_metrics(df, ["series"]).first()
    assert m.annualized_return is None and m.sharpe is None and m.n == 5


def test_regression_and_correlation_exact_case(spark):
    pts = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (6.0, None), (None, 1.0)]
    obs = spark.createDataFrame(
        [("f", dt.date(2021, 1, i + 1), x, y) for i, (x, y) in enumerate(pts)], "factor string, date date, x double, y double"
    )
    r = regression.factor_regressions(obs).first()
    assert r.n == 5
    assert r.slope == pytest.approx(0.6) and r.se_slope == pytest.approx(0.282843, abs=1e-6)
    assert r.p_slope == pytest.approx(0.124027, abs=1e-6)
    assert r.intercept == pytest.approx(2.2) and r.se_intercept == pytest.approx(0.938083, abs=1e-6)
    assert r.p_intercept == pytest.approx(0.100743, abs=1e-6)
    assert r.r2 == pytest.approx(0.6) and r.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    assert r.f == pytest.approx(4.5) and r.f_p == r.p_slope
    assert r.resid_min <= r.resid_q1 <= r.resid_median <= r.resid_q3 <= r.resid_max
    c = regression.factor_correlations(obs).first()
    assert c.correlation == pytest.approx(0.774597, abs=1e-6)
    assert c.p_value == pytest.approx(r.p_slope, rel=1e-9)


def test_constant_factor_gives_nulls_not_errors(spark):
    obs = spark.createDataFrame(
        [("f", dt.date(2021, 1, i + 1), 1.0, float(i)) for i in range(5)], "factor string, date date, x double, y double"
    )
    r = regression.factor_regressions(obs).first()
    assert r.n == 5 and r.slope is None and r.p_slope is None
    assert regression.factor_correlations(obs).first().correlation is None


def test_f_test_p_values_and_stars(spark):
    cases = [(0.826, 317), (3.316, 317), (0.222, 317), (2.098, 132)]
    df = spark.createDataFrame(cases, "f double, df int")
    out = df.select(t_two_sided_p(F.sqrt("f"), F.col("df")).alias("p")).withColumn("s", stars(F.col("p"))).collect()
    assert [round(r.p, 6) for r in out] == [0.364122, 0.069551, 0.637844, 0.149863]
    assert [r.s for r in out] == ["", "*", "", ""]


def test_a_series_without_a_name_keeps_its_metrics_and_residuals(spark):
    rows = [(None, dt.date(2020, m, 15), 0.01 * m, None, 0.5 * m * m) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "series string, date date, r double, rf double, x double")
    m = performance.performance_metrics(df.select("series", "date", "r", "rf"), ["series"], count_col="n").collect()
    assert len(m) == 1 and m[0]["n"] == 6 and m[0]["annualized_return"] > 0
