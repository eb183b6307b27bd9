"""From first quotes and weekly stock prices to at-the-money legs and straddles.

A contract enters at its first liquid quote.  Its underlying's price and
historical volatility come from the weekly stock row of the quote's week, and
the price at expiry from the weekly row of the expiry's week.  Per underlying,
option type and month the contract closest to the money becomes a *leg*; a
month with both a call leg and a put leg gives one *straddle*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.functions.calendar import week_bucket
from straddlekit.functions.nulls import floor_zero, null_safe_join, ratio, strict_mean, strict_sum
from straddlekit.operators.quotes import pick_first

# Moneyness band of candidate legs, both ends kept.
MONEYNESS_BAND = (0.9, 1.1)

LEG_COLUMNS = [
    "symbol", "optionid", "ticker", "issuer", "industry_group", "cp_flag", "date",
    "exdate", "mid", "spread", "strike", "price", "ex_price", "payoff", "moneyness",
    "hist_vola", "imp_vola", "delta", "gamma", "vega", "theta", "signal", "signal_rel",
]

# First-quote columns the legs read.
QUOTE_INPUTS = [
    "symbol", "optionid", "ticker", "issuer", "industry_group", "cp_flag", "date", "exdate",
    "strike_price", "impl_volatility", "mid", "spread", "delta", "gamma", "vega", "theta",
]

STRADDLE_COLUMNS = [
    "year", "month", "ticker", "issuer", "industry_group", "date", "exdate", "mid",
    "spread", "strike", "payoff", "hist_vola", "imp_vola", "delta", "gamma", "vega",
    "theta", "signal", "signal_rel",
]


def attach_prices(first: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add ``price`` and ``hist_vola`` at entry and ``ex_price`` at expiry.

    Both lookups match ticker (NULL-safe), calendar year and week bucket, of
    the quote date and of the expiry date respectively.  Contracts without
    both prices drop out, so Catalyst plans both joins as inner joins.  The weekly
    table grows with the number of stocks, so it is never sent whole to every task.
    """
    weekly = weekly.hint("merge")
    q = first.withColumns(
        {
            "__yd": F.year("date"), "__wd": week_bucket("date"),
            "__yx": F.year("exdate"), "__wx": week_bucket("exdate"),
        }
    )
    entry = weekly.select(
        F.col("ticker").alias("__et"), F.col("year").alias("__ey"), F.col("week").alias("__ew"),
        F.col("price"), F.col("hist_vola"),
    )
    expiry = weekly.select(
        F.col("ticker").alias("__xt"), F.col("year").alias("__xy"), F.col("week").alias("__xw"),
        F.col("price").alias("ex_price"),
    )
    j = q.join(
        entry,
        F.col("ticker").eqNullSafe(F.col("__et")) & (F.col("__yd") == F.col("__ey")) & (F.col("__wd") == F.col("__ew")),
        "left",
    ).join(
        expiry,
        F.col("ticker").eqNullSafe(F.col("__xt")) & (F.col("__yx") == F.col("__xy")) & (F.col("__wx") == F.col("__xw")),
        "left",
    )
    return j.drop("__yd", "__wd", "__yx", "__wx", "__et", "__ey", "__ew", "__xt", "__xy", "__xw")


def candidate_legs(first: DataFrame, weekly: DataFrame, band: tuple[float, float] = MONEYNESS_BAND) -> DataFrame:
    """Priced contracts with volatility signals inside the moneyness band."""
    lo, hi = band
    return priced_contracts(first, weekly).filter(F.col("moneyness").between(lo, hi))


def priced_contracts(first: DataFrame, weekly: DataFrame) -> DataFrame:
    """Contracts priced at entry and expiry, with volatility signals and moneyness."""
    return with_signals(attach_prices(first, weekly))


def with_signals(priced: DataFrame) -> DataFrame:
    """Signals and moneyness of contracts that have both prices and both volatilities."""
    call, put = F.col("cp_flag") == "C", F.col("cp_flag") == "P"
    priced = priced.withColumns(
        {"strike": F.col("strike_price") / 1000.0, "imp_vola": F.col("impl_volatility")}
    )
    complete = priced.filter(
        F.col("price").isNotNull() & F.col("ex_price").isNotNull() & F.col("strike").isNotNull()
        & F.col("hist_vola").isNotNull() & F.col("imp_vola").isNotNull()
    )
    signals = complete.withColumns(
        {
            "signal": F.col("hist_vola") - F.col("imp_vola"),
            "signal_rel": ratio("hist_vola", "imp_vola"),
            "moneyness": F.when(call, ratio("price", "strike")).when(put, ratio("strike", "price")),
        }
    )
    return signals


def option_legs(first: DataFrame, weekly: DataFrame, band: tuple[float, float] = MONEYNESS_BAND) -> DataFrame:
    """The closest at-the-money call and put per ticker and month, with payoff; see :func:`closest_legs`."""
    return closest_legs(candidate_legs(first, weekly, band))


def closest_legs(candidates: DataFrame) -> DataFrame:
    """One call and one put per ticker and month from contracts inside the band, with payoff.

    Per ticker (NULL is one group), option type and year-month of the quote
    date, the contract with the smallest |moneyness - 1| wins, ties to the
    smaller ``optionid``.  Payoff at expiry is floored at zero.
    """
    cand = candidates.withColumns(
        {"__y": F.year("date"), "__m": F.month("date"), "__dist": F.abs(F.col("moneyness") - 1.0)}
    )
    cols = [c for c in LEG_COLUMNS if c != "payoff"]
    legs = pick_first(cand, ["ticker", "cp_flag", "__y", "__m"], ["__dist", "optionid"], ["ticker", "cp_flag", "__y", "__m"] + [c for c in cols if c not in ("ticker", "cp_flag")])
    call, put = F.col("cp_flag") == "C", F.col("cp_flag") == "P"
    payoff = F.when(call, F.col("ex_price") - F.col("strike")).when(put, F.col("strike") - F.col("ex_price"))
    return legs.withColumn("payoff", floor_zero(payoff)).select(*LEG_COLUMNS)


def straddles(legs: DataFrame) -> DataFrame:
    """Pair each ticker-month's call and put legs into one straddle.

    Prices, payoff and Greeks are summed, strike and volatilities averaged, and
    a missing leg value makes the total missing.  Descriptive fields come from
    the call.  Months with a single leg give no straddle.
    """
    call = F.col("cp_flag") == "C"
    g = legs.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "ticker").agg(
        F.count(F.lit(1)).alias("__legs"),
        F.max(F.when(call, F.struct("issuer", "industry_group", "date", "exdate"))).alias("__call"),
        *[strict_sum(c).alias(c) for c in ("mid", "spread", "payoff", "delta", "gamma", "vega", "theta")],
        *[strict_mean(c).alias(c) for c in ("strike", "hist_vola", "imp_vola", "signal", "signal_rel")],
    )
    return g.filter(F.col("__legs") > 1).select(
        "year", "month", "ticker",
        F.col("__call.issuer").alias("issuer"),
        F.col("__call.industry_group").alias("industry_group"),
        F.col("__call.date").alias("date"),
        F.col("__call.exdate").alias("exdate"),
        *STRADDLE_COLUMNS[7:],
    )


def band_coverage(first: DataFrame, weekly: DataFrame, band: tuple[float, float] = MONEYNESS_BAND) -> DataFrame:
    """How often the moneyness band leaves an underlying without a leg.

    Per year and month of the quote date and option type: underlyings with a
    priced contract, those with a contract inside ``band`` (a leg), the share
    left without one, and the mean and largest |moneyness - 1| of the legs
    (the closest contract of each underlying).  A missing ticker is one
    underlying, as in :func:`option_legs`.  Both steps aggregate with a
    map-side partial step.
    """
    lo, hi = band
    inside = F.col("moneyness").between(lo, hi)
    per_name = (
        priced_contracts(first, weekly)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "cp_flag", "ticker")
        .agg(F.min(F.when(inside, F.abs(F.col("moneyness") - 1.0))).alias("__dist"))
    )
    g = per_name.groupBy("year", "month", "cp_flag").agg(
        F.count(F.lit(1)).alias("priced"),
        F.count("__dist").alias("with_leg"),
        F.avg("__dist").alias("mean_distance"),
        F.max("__dist").alias("max_distance"),
    )
    return g.select(
        "year", "month", "cp_flag", "priced", "with_leg",
        (1.0 - F.col("with_leg") / F.col("priced")).alias("empty_share"),
        "mean_distance", "max_distance",
    )


def payoff_return_gaps(legs: DataFrame, weekly: DataFrame, prepared: DataFrame) -> DataFrame:
    """How far a leg's price change from entry to expiry departs from the stock's returns.

    ``price_change`` is the ratio of the two weekly prices, ``growth`` the
    compounded daily returns between their dates, and ``gap`` what the returns
    leave unexplained: near 0 as a rule, -0.5 after a two-for-one split.
    ``prepared`` holds the daily rows (see :func:`straddlekit.operators.equity.prepared_equity`).
    Rows without a ticker are one series.  Returns are compounded per ticker and
    day first, so a busy series joins one row a day.  All tables here grow with the
    number of stocks, so none is sent whole to every task.
    """
    days = weekly.hint("merge").select("ticker", "year", "week", F.col("date").alias("__day"))
    dated = legs.select("optionid", "ticker", "date", "exdate", "price", "ex_price")
    for column, out in (("date", "price_date"), ("exdate", "ex_date")):
        dated = dated.withColumns({"year": F.year(column), "week": week_bucket(column)})
        dated = null_safe_join(dated, days, ["ticker", "year", "week"], "left").withColumnRenamed("__day", out)
    daily = prepared.groupBy("ticker", "date").agg(F.product(1.0 + F.col("return")).alias("__growth"))
    spans = (
        dated.select("ticker", "price_date", "ex_date")
        .where("price_date < ex_date")
        .distinct()
        .withColumn("date", F.explode(F.sequence(F.date_add("price_date", 1), "ex_date")))
    )
    span = ["ticker", "price_date", "ex_date"]
    growth = null_safe_join(spans, daily.hint("merge"), ["ticker", "date"], "inner").groupBy(*span).agg(F.product("__growth").alias("__g"))
    out = null_safe_join(dated.drop("year", "week"), growth.hint("merge"), span, "left").select(
        "optionid", "ticker", "price_date", "ex_date",
        ratio("ex_price", "price").alias("price_change"), F.coalesce("__g", F.lit(1.0)).alias("growth"),
    )
    return out.withColumn("gap", ratio("price_change", "growth") - 1.0)
