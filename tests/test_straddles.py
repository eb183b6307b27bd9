import datetime as dt

import pytest

from straddlekit.operators import quotes, straddles
from straddlekit.sources.tables import QUOTE_SCHEMA

WEEKLY = "date date, ticker string, price double, return double, hist_vola double, year int, week int"


def first_quote(spark, rows):
    full = []
    for r in rows:
        row = {f.name: None for f in QUOTE_SCHEMA.fields}
        row.update(r)
        full.append(tuple(row[f.name] for f in QUOTE_SCHEMA.fields))
    q = spark.createDataFrame(full, QUOTE_SCHEMA)
    return quotes.add_days_to_expiry(quotes.add_mid_spread(q)).select(*quotes.CLEAN_QUOTE_COLUMNS)


def contract(oid, cp, strike, bid, offer, iv, date=dt.date(2021, 1, 4), exdate=dt.date(2021, 1, 29), ticker="XYZ", delta=0.5):
    return dict(V1=oid, optionid=oid, secid=1, symbol=f"S{oid}", cp_flag=cp, strike_price=strike,
                best_bid=bid, best_offer=offer, impl_volatility=iv, date=date, exdate=exdate,
                ticker=ticker, issuer="Xyz Corp", industry_group=7, open_interest=5, delta=delta)


def weekly(spark, ticker="XYZ"):
    rows = [
        (dt.date(2021, 1, 4), ticker, 100.0, 0.0, 0.30, 2021, 1),
        (dt.date(2021, 1, 29), ticker, 108.0, 0.0, 0.30, 2021, 5),
    ]
    return spark.createDataFrame(rows, WEEKLY)


def test_closest_at_the_money_legs_pair_into_a_straddle(spark):
    q = first_quote(spark, [
        contract(1, "C", 100000, 2.9, 3.1, 0.25),
        contract(2, "C", 105000, 1.0, 1.2, 0.25),
        contract(3, "P", 99000, 2.3, 2.7, 0.20),
    ])
    legs = straddles.option_legs(q, weekly(spark))
    assert sorted(r.optionid for r in legs.collect()) == [1, 3]
    s = straddles.straddles(legs).collect()
    assert len(s) == 1
    s = s[0]
    assert s.mid == pytest.approx(5.5) and s.spread == pytest.approx(0.6)
    assert s.strike == pytest.approx(99.5) and s.payoff == pytest.approx(8.0)
    assert s.signal == pytest.approx(0.075) and s.signal_rel == pytest.approx(1.35)
    assert s.date == dt.date(2021, 1, 4) and s.issuer == "Xyz Corp"


def test_moneyness_band_is_inclusive(spark):
    # Calls with strike 100 while the stock trades at 89, 90, 110 and 111.
    rows = []
    for i, price in enumerate([89.0, 90.0, 110.0, 111.0]):
        t = f"T{i}"
        rows.append((dt.date(2021, 1, 4), t, price, 0.0, 0.3, 2021, 1))
        rows.append((dt.date(2021, 1, 29), t, price, 0.0, 0.3, 2021, 5))
    w = spark.createDataFrame(rows, WEEKLY)
    q = first_quote(spark, [contract(10 + i, "C", 100000, 1.0, 1.1, 0.2, ticker=f"T{i}") for i in range(4)])
    kept = sorted(r.ticker for r in straddles.candidate_legs(q, w).collect())
    assert kept == ["T1", "T2"]


def test_lone_leg_gives_no_straddle_and_missing_greek_propagates(spark):
    q = first_quote(spark, [
        contract(1, "C", 100000, 2.9, 3.1, 0.25, ticker="ONE"),
        contract(2, "C", 100000, 2.9, 3.1, 0.25, ticker="TWO"),
        contract(3, "P", 100000, 2.9, 3.1, 0.25, ticker="TWO", delta=None),
    ])
    w = weekly(spark, "ONE").unionByName(weekly(spark, "TWO"))
    s = straddles.straddles(straddles.option_legs(q, w)).collect()
    assert [r.ticker for r in s] == ["TWO"] and s[0].delta is None


def test_expiry_price_is_the_first_row_of_the_expiry_week(spark):
    # Prices on 2021-01-08 (100) and 2021-01-14 (110) share week 2; expiry on the 14th.
    rows = [
        (dt.date(2021, 1, 4), "XYZ", 100.0, 0.0, 0.3, 2021, 1),
        (dt.date(2021, 1, 8), "XYZ", 100.0, 0.0, 0.3, 2021, 2),
    ]
    w = spark.createDataFrame(rows, WEEKLY)
    q = first_quote(spark, [contract(1, "C", 100000, 1.0, 1.1, 0.2, exdate=dt.date(2021, 1, 14))])
    assert straddles.attach_prices(q, w).first().ex_price == 100.0


def test_payoff_is_never_negative_and_keeps_null_flags_out(spark):
    q = first_quote(spark, [
        contract(1, "C", 110000, 1.0, 1.1, 0.2),
        contract(2, "P", 92000, 1.0, 1.1, 0.2),
        contract(3, None, 100000, 1.0, 1.1, 0.2),
    ])
    legs = straddles.option_legs(q, weekly(spark)).collect()
    assert legs and all(r.payoff >= 0 for r in legs)
    assert {r.cp_flag for r in legs} <= {"C", "P"}


def test_band_coverage_counts_underlyings_with_and_without_a_leg(spark):
    # Calls with strike 100 while the stocks trade at 89, 95, 95, 110 and 111; one put at 95.
    rows = []
    for i, price in enumerate([89.0, 95.0, 110.0, 111.0]):
        rows.append((dt.date(2021, 1, 4), f"T{i}", price, 0.0, 0.3, 2021, 1))
        rows.append((dt.date(2021, 1, 29), f"T{i}", price, 0.0, 0.3, 2021, 5))
    w = spark.createDataFrame(rows, WEEKLY)
    q = first_quote(spark, [
        *[contract(10 + i, "C", 100000, 1.0, 1.1, 0.2, ticker=f"T{i}") for i in range(4)],
        contract(20, "C", 97000, 1.0, 1.1, 0.2, ticker="T1"),
        contract(21, "P", 100000, 1.0, 1.1, 0.2, ticker="T1"),
    ])
    out = {r.cp_flag: r for r in straddles.band_coverage(q, w).collect()}
    calls, puts = out["C"], out["P"]
    assert (calls.year, calls.month, calls.priced, calls.with_leg) == (2021, 1, 4, 2)
    assert calls.empty_share == pytest.approx(0.5)
    # T1's closest call is the 97 strike (95 / 97), T2's is 110 / 100.
    assert calls.mean_distance == pytest.approx(((1 - 95 / 97) + 0.1) / 2)
    assert calls.max_distance == pytest.approx(0.1)
    assert (puts.priced, puts.with_leg, puts.empty_share) == (1, 1, 0.0)
    assert puts.max_distance == pytest.approx(100 / 95 - 1)
