"""Implied volatilities, forecasts, payoff gaps and factor loadings on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from straddlekit.operators import loadings, straddles


def test_a_split_shows_as_a_gap(spark):
    legs = spark.sql("select 1L optionid, cast(null as string) ticker, date'2021-01-05' date, date'2021-01-20' exdate, 100D price, 55D ex_price")
    weekly = spark.sql("select cast(null as string) ticker, 2021 year, 1 week, date'2021-01-04' date union all select null, 2021, 3, date'2021-01-15'")
    rows = [(None, dt.date(2021, 1, d), r) for d, r in ((4, 5.0), (5, 0.1), (15, 0.0), (16, 3.0))]
    prepared = spark.createDataFrame(rows, "ticker string, date date, return double")
    row = straddles.payoff_return_gaps(legs, weekly, prepared).first()
    assert (row["price_change"], row["growth"], row["gap"]) == pytest.approx((0.55, 1.1, -0.5))


def test_stock_history_is_not_sent_whole_to_every_task(spark):
    rows = spark.range(3).selectExpr("id optionid", "string(id) ticker", "date'2021-01-05' date", "date'2021-01-20' exdate", "100D price", "55D ex_price", "0.1D return", "2021 year", "int(id) week")
    plan = straddles.payoff_return_gaps(rows, rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_loadings_match_least_squares(spark):
    rng = np.random.default_rng(2)
    months = [(2020 + i // 12, i % 12 + 1) for i in range(20)]
    x = rng.normal(0, 3, (20, 4)).round(4)
    factors = spark.createDataFrame([(f" {y}{m:02d}", *map(float, v)) for (y, m), v in zip(months, x)], "period string, mkt_rf double, smb double, hml double, rf double")
    returns = rng.normal(0, 0.05, 20).round(6)
    rows = [(p, dt.date(y, m, 3), "A", "N", 1.0, str(r)) for p, n in ((1, 20), (2, 4)) for (y, m), r in list(zip(months, returns))[:n]]
    stock = spark.createDataFrame(rows + rows[:3] + [(3, dt.date(2020, 1, 3), "A", "N", 1.0, "C")], "PERMNO long, date date, TICKER string, COMNAM string, PRC double, RET string")
    got = {r["permno"]: r for r in loadings.factor_loadings(stock, factors).collect()}
    y, design = returns - x[:, 3] / 100, np.column_stack([np.ones(20), x[:, :3] / 100])
    beta, sse, *_ = np.linalg.lstsq(design, y)
    error = np.sqrt(sse[0] / 16 * np.linalg.inv(design.T @ design)[0, 0])
    want = [*beta, beta[0] / error, 1 - sse[0] / ((y - y.mean()) ** 2).sum()]
    assert list(got[1])[2:] == pytest.approx(want)
    assert [tuple(got[p])[1:] for p in (2, 3)] == [(4, *[None] * 6), (0, *[None] * 6)]
