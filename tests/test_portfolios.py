import datetime as dt

import pytest

from pyspark.sql import functions as F

from straddlekit.operators import portfolios

STRADDLE = "year int, month int, ticker string, date date, mid double, spread double, payoff double, hist_vola double, imp_vola double, signal double, signal_rel double"


def straddle_rows(spark, rows):
    out = []
    for t, hv, iv in rows:
        out.append((2021, 3, t, dt.date(2021, 3, 1), 2.0, 0.2, 2.5, hv, iv, hv - iv, hv / iv))
    return spark.createDataFrame(out, STRADDLE)


def test_sides_rank_by_different_signals(spark):
    s = straddle_rows(spark, [("A", 0.5, 0.7), ("B", 0.1, 0.2), ("C", 0.9, 0.6), ("D", 0.2, 0.1)])
    m = {(r.strat, r.ticker) for r in portfolios.portfolio_members(s, n=1).collect()}
    assert m == {("High", "D"), ("Low", "A")}
    m = {(r.strat, r.ticker) for r in portfolios.portfolio_members(s, n=1, low_by="signal_rel").collect()}
    assert m == {("High", "D"), ("Low", "B")}


def test_short_month_puts_every_straddle_on_both_sides_and_profit_cancels(spark):
    s = straddle_rows(spark, [("A", 0.5, 0.7), ("B", 0.1, 0.2), ("C", 0.9, 0.6)])
    p = portfolios.backtest(s, n=5)
    rows = {r.strat: r for r in p.collect()}
    assert rows["High"].mid == pytest.approx(6.0) and rows["High"].payoff == pytest.approx(7.5)
    assert rows["High"].spread == pytest.approx(0.1)
    assert rows["High"].profit_rel == rows["Low"].profit_rel
    ls = portfolios.long_short(p).first()
    assert ls.profit == 0.0 and ls.value == 0.0 and ls.date == dt.date(2021, 3, 15)


def test_ties_and_missing_signals(spark):
    rows = [(2021, 3, t, dt.date(2021, 3, 1), 1.0, 0.1, 1.0, 0.2, 0.2, sig, rel)
            for t, sig, rel in [("A", 0.0, 1.0), ("B", 0.0, 1.0), ("C", None, None), (None, 0.0, 1.0)]]
    s = spark.createDataFrame(rows, STRADDLE)
    m = {(r.strat, r.rank): r.ticker for r in portfolios.portfolio_members(s, n=2).collect()}
    # High: missing signal first, then the larger ticker (a missing ticker sorts last).
    assert m[("High", 1)] == "C" and m[("High", 2)] is None
    # Low: smallest signal, ties to the smaller ticker, missing signal last.
    assert m[("Low", 1)] == "A" and m[("Low", 2)] == "B"


def portfolio_series(spark):
    rows = []
    for i, (h, l) in enumerate([(0.5, 0.1), (0.1, -0.1), (-0.2, 0.1)]):
        rows.append((2021, i + 1, "High", 0.10, h))
        rows.append((2021, i + 1, "Low", 0.06, l))
    return spark.createDataFrame(rows, "year int, month int, strat string, spread double, profit_rel double")


def test_long_short_value_costs_and_return(spark):
    out = portfolios.long_short(portfolio_series(spark)).orderBy("date").collect()
    assert [round(r.value, 10) for r in out] == [0.4, 0.6, 0.3]
    assert [round(r.value_tc, 10) for r in out] == [0.36, 0.52, 0.18]
    assert out[0].return_ is None if hasattr(out[0], "return_") else out[0]["return"] is None
    assert out[1]["return"] == pytest.approx(0.5) and out[2]["return"] == pytest.approx(-0.5)


def test_profit_summary_quartiles_interpolate(spark):
    rows = [(2021, m, "High", 0.0, v) for m, v in enumerate([1.0, 2.0, 4.0, 8.0], start=1)]
    p = spark.createDataFrame(rows, "year int, month int, strat string, spread double, profit_rel double")
    r = portfolios.profit_summary(p).first()
    assert (r["min"], r.q1, r.median, r.mean, r.q3, r["max"]) == (1.0, 1.75, 3.0, 3.75, 5.0, 8.0)


def test_value_index_turns_null_from_a_missing_profit_on(spark):
    rows = [(2021, 1, "High", 0.0, 0.1), (2021, 2, "High", 0.0, None), (2021, 3, "High", 0.0, 0.2)]
    p = spark.createDataFrame(rows, "year int, month int, strat string, spread double, profit_rel double")
    got = [r.value for r in portfolios.portfolio_value_index(p).orderBy("date").collect()]
    assert got[0] == pytest.approx(100.1) and got[1] is None and got[2] is None


def test_grid_contains_the_main_variant(spark):
    names = [(chr(65 + i), 0.1 + 0.05 * i, 0.3 - 0.01 * i * i) for i in range(12)]
    s = straddle_rows(spark, names).unionByName(
        straddle_rows(spark, names).withColumn("month", portfolios.F.lit(4))
    )
    grid = portfolios.backtest_grid(s)
    main = portfolios.long_short(portfolios.backtest(s))
    sub = grid.filter("n = 5 and high_by = 'signal_rel' and low_by = 'signal'").drop("n", "high_by", "low_by")
    assert sub.exceptAll(main).count() == 0 and main.exceptAll(sub).count() == 0
    assert grid.select("n", "high_by", "low_by").distinct().count() == 40


def test_outlier_rule_drops_named_and_missing_ticker_rows(spark):
    rows = [(2022, 9, t, dt.date(2022, 9, 26), 1.0, 0.1, 1.0, 0.2, 0.2, 0.0, 1.0) for t in ["BHVN", None, "KEEP"]]
    s = spark.createDataFrame(rows, STRADDLE)
    assert [r.ticker for r in portfolios.exclude_outliers(s).collect()] == ["KEEP"]


def test_turnover_matches_names_across_calendar_months(spark):
    rows = [
        (2021, 11, "High", "A"), (2021, 11, "High", None), (2021, 11, "Low", "B"),
        (2021, 12, "High", "A"), (2021, 12, "High", None), (2021, 12, "High", "C"), (2021, 12, "Low", "A"),
        (2022, 1, "High", "C"), (2022, 1, "High", "D"),
        (2022, 3, "High", "D"),  # February is missing
    ]
    m = spark.createDataFrame(rows, "year int, month int, strat string, ticker string")
    out = {(r.year, r.month, r.strat): r for r in portfolios.portfolio_turnover(m).collect()}
    assert len(out) == 6
    assert out[(2021, 11, "High")].turnover is None and out[(2021, 11, "Low")].turnover is None
    # A and the missing ticker stay, C is new; Low swaps B for A.
    dec = out[(2021, 12, "High")]
    assert (dec.members, dec.kept) == (3, 2) and dec.turnover == pytest.approx(1 / 3)
    assert out[(2021, 12, "Low")].turnover == pytest.approx(1.0)
    # The year boundary counts as consecutive months.
    jan = out[(2022, 1, "High")]
    assert (jan.members, jan.kept) == (2, 1) and jan.turnover == pytest.approx(0.5)
    assert out[(2022, 3, "High")].kept == 0 and out[(2022, 3, "High")].turnover is None


def test_industry_returns_weight_by_premium_and_keep_missing_groups(spark):
    rows = [
        (2021, 3, "A", "tech", 1.0, 2.0), (2021, 3, "B", "tech", 3.0, 2.0),
        (2021, 3, "C", None, 2.0, 1.0), (2021, 3, "D", "bank", 1.0, None),
        (2021, 4, "A", "tech", 2.0, 3.0),
    ]
    s = spark.createDataFrame(rows, "year int, month int, ticker string, industry_group string, mid double, payoff double")
    out = {(r.month, r.industry_group): r for r in portfolios.industry_straddle_returns(s).collect()}
    tech = out[(3, "tech")]
    assert tech.straddles == 2 and tech.mid == 4.0 and tech.payoff == 4.0 and tech.profit == 0.0
    assert tech.profit_rel == 0.0 and tech.mean_profit_rel == pytest.approx((1.0 + -1 / 3) / 2)
    assert out[(3, None)].profit_rel == pytest.approx(-0.5)
    assert out[(3, "bank")].payoff is None and out[(3, "bank")].profit_rel is None
    assert out[(4, "tech")].profit_rel == pytest.approx(0.5)


def test_returns_are_relative_to_the_starting_capital(spark):
    sides = [(2021, m, side, profit, 0.0) for m, high in ((1, 0.5), (2, 1.5)) for side, profit in (("High", high), ("Low", 0.0))]
    df = spark.createDataFrame(sides, "year int, month int, strat string, profit_rel double, spread double")
    rows = portfolios.long_short(df, capital=9.5).orderBy("date").collect()
    assert [r["value"] for r in rows] == [10.0, 11.5]
    assert rows[0]["return"] == pytest.approx(0.5 / 9.5)
    assert rows[1]["return"] == 0.15


def test_open_legs_keep_their_last_mid_until_the_day_before_expiry(spark):
    day = lambda d: f"2021-03-{d:02d}"
    members = spark.createDataFrame([("High", None, 2021, 3)], "strat string, ticker string, year int, month int")
    legs = spark.createDataFrame(
        [(None, day(1), 1, day(5), 2.0), (None, day(2), 2, day(4), 3.0), ("X", day(1), 3, day(5), 9.0)],
        "ticker string, date string, optionid long, exdate string, mid double",
    ).withColumns({c: F.to_date(c) for c in ("date", "exdate")})
    quotes = [(1, 1, 1, 2.0), (2, 2, 2, 3.0), (3, 1, 3, 2.5), (4, 1, 3, 2.75), (5, 3, 4, 9.0), (6, 1, 5, 7.0)]
    clean = spark.createDataFrame([(v, o, day(d), m) for v, o, d, m in quotes], "V1 long, optionid long, date string, mid double")
    rows = portfolios.daily_values(members, legs, clean.withColumn("date", F.to_date("date"))).orderBy("date").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 2.0, 2.0), (2, 5.0, 5.0), (2, 5.0, 5.75), (1, 2.0, 2.75)]
