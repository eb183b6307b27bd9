import datetime as dt


from straddlekit.operators import quotes
from straddlekit.sources.tables import QUOTE_SCHEMA

D = dt.date(2021, 3, 1)


def quote(v1, optionid, days, bid=1.0, offer=1.2, oi=10, date=D, cp="C", strike=100000, ticker="AAA"):
    row = {f.name: None for f in QUOTE_SCHEMA.fields}
    row.update(
        V1=v1, secid=1, date=date, symbol=f"S{optionid}", exdate=date + dt.timedelta(days=days),
        cp_flag=cp, strike_price=strike, best_bid=bid, best_offer=offer, open_interest=oi,
        optionid=optionid, ticker=ticker,
    )
    return tuple(row[f.name] for f in QUOTE_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_maturity_window_keeps_both_ends(spark):
    rows = [quote(i, i, d) for i, d in enumerate([-1, 0, 40, 41])]
    kept = sorted(r.diff for r in quotes.clean_quotes(frame(spark, rows)).collect())
    assert kept == [0, 40]


def test_illiquid_quotes_are_dropped(spark):
    rows = [
        quote(1, 1, 10, bid=0.0),
        quote(2, 2, 10, bid=1.0, offer=1.0),
        quote(3, 3, 10, bid=1.0, offer=0.9),
        quote(4, 4, 10, oi=0),
        quote(5, 5, 10, offer=None),
        quote(6, 6, 10, oi=None),
        quote(7, 7, 10),
    ]
    out = quotes.clean_quotes(frame(spark, rows)).collect()
    assert [r.V1 for r in out] == [7]
    assert abs(out[0].mid - 1.1) < 1e-12 and abs(out[0].spread - 0.2) < 1e-12


def test_repeated_rows_stay_repeated(spark):
    rows = [quote(1, 1, 10), quote(1, 1, 10)]
    assert quotes.clean_quotes(frame(spark, rows)).count() == 2


def test_rejection_reasons_take_the_first_failed_rule(spark):
    rows = [
        quote(1, 1, 41, bid=0.0),
        quote(2, 2, 10, bid=0.0),
        quote(3, 3, 10, bid=1.0, offer=1.0),
        quote(4, 4, 10, oi=0),
        quote(5, 5, 10),
        quote(6, 6, 10, offer=None),
    ]
    got = {r.reason: r.rows for r in quotes.rejection_counts(frame(spark, rows)).collect()}
    assert got == {"expiry_window": 1, "no_bid": 1, "no_spread": 2, "no_open_interest": 1, "kept": 1}


def test_first_quote_is_the_earliest_eligible_one(spark):
    # One contract quoted 41, 39 and 38 days before expiry: the first quote is
    # ineligible, so the entry is the one at 39 days.
    exdate = dt.date(2021, 5, 1)
    rows = [
        quote(10, 7, 41, date=exdate - dt.timedelta(days=41)),
        quote(11, 7, 39, date=exdate - dt.timedelta(days=39)),
        quote(12, 7, 38, date=exdate - dt.timedelta(days=38)),
        quote(5, 8, 20), quote(4, 8, 20),
    ]
    first = {r.optionid: r for r in quotes.first_quotes(quotes.clean_quotes(frame(spark, rows))).collect()}
    assert first[7].diff == 39 and first[7].V1 == 11
    assert first[8].V1 == 4


def test_first_quote_does_not_depend_on_partitioning(spark):
    rows = [quote(v, v % 13, 5 + v % 30, date=D + dt.timedelta(days=v % 17)) for v in range(300)]
    df = frame(spark, rows)
    a = quotes.first_quotes(quotes.clean_quotes(df.repartition(1)))
    b = quotes.first_quotes(quotes.clean_quotes(df.repartition(7, "V1")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == 13


def test_extreme_strikes_keep_ties_and_null_tickers(spark):
    rows = [
        quote(1, 1, 10, cp="C", strike=90000, ticker=None),
        quote(2, 2, 10, cp="C", strike=90000, ticker=None),
        quote(3, 3, 10, cp="C", strike=95000, ticker=None),
        quote(4, 4, 10, cp="P", strike=110000, ticker=None),
        quote(5, 5, 10, cp="P", strike=100000, ticker=None),
        quote(6, 6, 10, cp="C", strike=80000, ticker="BBB"),
    ]
    first = quotes.first_quotes(quotes.clean_quotes(frame(spark, rows)))
    got = sorted(r.optionid for r in quotes.extreme_strike_quotes(first).collect())
    assert got == [1, 2, 4, 6]
    pairs = sorted(r.optionid for r in quotes.extreme_strike_quotes(first, both_sides=True).collect())
    assert pairs == [1, 2, 4]


def test_duplicate_rows_are_counted_by_export_row(spark):
    rows = [quote(1, 1, 10), quote(1, 1, 10), quote(1, 1, 10), quote(2, 2, 10)]
    got = [(r.V1, r.copies) for r in quotes.duplicate_rows(frame(spark, rows)).collect()]
    assert got == [(1, 3)]
    assert quotes.row_count(frame(spark, rows)).first().rows == 4
