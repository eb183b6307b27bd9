"""Choices and forecasts may use nothing that was not known when buying."""

from datetime import date, timedelta

import numpy as np
import pytest

from straddlekit.operators import foresight
from straddlekit.operators.straddles import QUOTE_INPUTS

DAILY = "permno int, date date, ticker string, price double, hist_vola double"
TEXT = {"symbol", "ticker", "issuer", "industry_group", "cp_flag"}
QUOTES = "V1 int, " + ", ".join(f"{c} {'string' if c in TEXT else 'date' if c in ('date', 'exdate') else 'int' if c == 'optionid' else 'double'}" for c in QUOTE_INPUTS)


def quote(v1, option, ticker, day, expiry, implied=0.3):
    known = {"optionid": option, "ticker": ticker, "cp_flag": "C", "date": day, "exdate": expiry, "strike_price": 50000.0, "impl_volatility": implied}
    return (v1, *[known.get(c) for c in QUOTE_INPUTS])


@pytest.fixture
def quotes():
    march = date(2020, 3, 20)
    return [
        quote(1, 1, "A", date(2020, 2, 3), march), quote(2, 1, "A", date(2020, 2, 20), march), quote(3, 1, "A", date(2020, 2, 20), march, 0.4),
        quote(4, 1, "A", date(2020, 2, 27), march, None),  # its last quote lacks a volatility
        quote(5, 2, "A", date(2020, 2, 10), date(2020, 2, 21)), quote(6, 3, None, date(2020, 2, 28), march), quote(7, 4, "B", date(2020, 2, 4), march),
        quote(8, 5, "A", date(2020, 3, 5), date(2020, 4, 17)),  # no prices up to its expiry
    ]


def test_contracts_are_taken_as_known_on_the_last_trading_day(spark, quotes):
    daily = [
        (1, date(2020, 2, 26), "A", 49.0, 0.1), (2, date(2020, 2, 26), "A", 50.0, 0.2), (1, date(2020, 2, 28), "A", 51.0, 0.5),
        (1, date(2020, 3, 19), "A", 60.0, 0.6), (1, date(2020, 3, 23), "A", 99.0, 0.6), (9, date(2020, 2, 27), None, 1.0, 0.1), (3, date(2020, 3, 2), "B", 7.0, 0.1),
    ]

    def found(rows):
        contracts = foresight.contracts_on_decision_days(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(rows, DAILY))
        return {r["optionid"]: (r["date"], r["impl_volatility"], r["decision"], r["price"], r["hist_vola"], r["ex_price"]) for r in contracts.collect()}

    kept = (date(2020, 2, 20), 0.4, date(2020, 2, 27), 50.0, 0.2)
    assert found(daily)[1] == (*kept, 60.0)
    # B has no price before March.
    assert found(daily)[4][3:] == (None, None, 7.0) and found(daily).keys() == {1, 4}
    assert found(daily + [(1, date(2020, 3, 20), "A", 70.0, 0.9)])[1] == (*kept, 70.0)
    assert found(daily[:4]) == {} and found([]) == {}


def test_forecasts_are_fitted_to_expired_contracts(spark):
    rng = np.random.default_rng(5)
    rows = [(date(2020, 1, 1) + timedelta(int(d)), *rng.uniform(0.1, 0.9, 3).tolist()) for d in rng.integers(0, 120, 200)]
    table = lambda some: spark.createDataFrame(some, "exdate date, implied double, historical double, realized double")
    months = spark.createDataFrame([(2020, 1), (2020, 2), (2020, 4), (2020, 4), (2020, 9)], "year int, month int")
    found = {r["month"]: r for r in foresight.monthly_forecasts(table(rows), months).collect()}
    assert found.keys() == {2, 4, 9}
    for month, row in found.items():
        past = np.array([r[1:] for r in rows if r[0] < date(2020, month, 1)])
        fit = np.linalg.lstsq(np.column_stack((np.ones(len(past)), past[:, :2])), past[:, 2], rcond=None)[0]
        assert row["contracts"] == len(past) and [row[c] for c in foresight.FIT] == pytest.approx(fit.tolist(), abs=1e-9)
    earlier = {r["month"]: r for r in foresight.monthly_forecasts(table([r for r in rows if r[0] < date(2020, 4, 1)]), months).collect()}
    assert [earlier[4][c] for c in foresight.FIT] == pytest.approx([found[4][c] for c in foresight.FIT])
    assert foresight.monthly_forecasts(table([(r[0], 0.2, *r[2:]) for r in rows]), months).count() == 0


def test_forecasts_replace_past_volatility(spark):
    legs = spark.createDataFrame([(date(2020, 2, 3), 0.5, 0.2, 0.0, 0.0), (date(2020, 3, 3), 0.5, 0.2, 0.0, 0.0)], "date date, hist_vola double, imp_vola double, signal double, signal_rel double")
    fits = spark.createDataFrame([(2020, 3, 40, 0.1, 0.5, 0.4)], "year int, month int, contracts long, a double, b double, c double")
    (leg,) = foresight.with_forecasts(legs, fits).collect()
    assert leg["date"] == date(2020, 3, 3) and (leg["hist_vola"], leg["signal"], leg["signal_rel"]) == pytest.approx((0.4, 0.2, 2.0))
