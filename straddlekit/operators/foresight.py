"""The strategy with nothing but what was known when buying.

The study picks contracts and ranks straddles in hindsight over a whole month,
and takes past volatility as its forecast.  Here all choices of a month are made
on its last trading day, or the forecast is fitted to outcomes known by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.nulls import ratio
from straddlekit.operators.regression import plane_fits
from straddlekit.operators.straddles import QUOTE_INPUTS

FIT = ["a", "b", "c"]


def latest_rows(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """``ticker, date, latest``: the ticker's last row up to each wanted date, as ``permno, price, hist_vola``.

    On the same date the larger permno counts.  A ticker's dates are one group,
    whose size the calendar bounds.
    """
    known = daily.groupBy("ticker", "date").agg(F.max(F.struct("permno", "price", "hist_vola")).alias("row"))
    upto = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        known.join(wanted.select("ticker", "date").distinct().withColumn("wanted", F.lit(True)), ["ticker", "date"], "full")
        .withColumn("latest", F.last("row", ignorenulls=True).over(upto))
        .where("wanted")
        .select("ticker", "date", "latest")
    )


def contracts_on_decision_days(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Contracts that expire in the next month, as quoted and priced on a month's last trading day.

    Each contract has its last quote of the month that carries an implied
    volatility (same date: the larger ``V1``).  A month is left out while the
    stock prices end before one of its contracts expires.  Rows without a ticker
    take no part.
    """
    daily = daily.where("ticker is not null")
    quotes = clean.where("ticker is not null").withColumn("bought", F.trunc("date", "month"))
    usable = (F.trunc("exdate", "month") == F.add_months("bought", 1)) & F.col("impl_volatility").isNotNull()
    priced_until = daily.agg(F.max("date")).first()[0]
    months = quotes.groupBy("bought").agg(F.max("date").alias("decision"), F.max(F.when(usable, F.col("exdate"))).alias("expired"))
    months = months.where(F.col("expired") <= F.lit(priced_until).cast("date")).select("bought", "decision")
    last = quotes.where(usable).groupBy("bought", "optionid").agg(F.max(F.struct("date", "V1", *[c for c in QUOTE_INPUTS if c not in ("date", "optionid")])).alias("quote"))
    # One row a month, whatever the number of quotes.
    contracts = last.join(F.broadcast(months), "bought").select("optionid", "quote.*", "decision")
    dates = contracts.select("ticker", F.explode(F.array("decision", "exdate")).alias("date"))
    known = latest_rows(daily, dates)
    at = lambda date, **columns: known.select("ticker", F.col("date").alias(date), *[F.col("latest")[c].alias(n) for n, c in columns.items()])
    entry = at("decision", price="price", hist_vola="hist_vola")
    return contracts.join(entry, ["ticker", "decision"]).join(at("exdate", ex_price="price"), ["ticker", "exdate"])


def monthly_forecasts(volatilities: DataFrame, months: DataFrame, least: int = 30) -> DataFrame:
    """``year, month, contracts, a, b, c``: fits of ``realized = a + b * implied + c * historical``.

    Each month is fitted to all contracts that expired before it began.  Months
    with fewer than ``least`` of them, or without a unique solution, are left out.
    """
    rows = volatilities.select(
        F.trunc("exdate", "month").alias("first"), F.col("realized").alias("y"), F.col("implied").alias("i"), F.col("historical").alias("h")
    )
    pairs = ["ii", "hh", "ih", "iy", "hy"]
    sums = rows.groupBy("first").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in "yih"], *[F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in pairs]
    )
    asked = months.select("year", "month", F.make_date("year", "month", F.lit(1)).alias("first")).distinct()
    # One row a month from here on.
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    upto = asked.join(sums, "first", "full").select("year", "month", *[F.sum(c).over(earlier).alias(c) for c in ("n", *"yih", *pairs)])
    upto = upto.where((F.col("n") >= least) & F.col("year").isNotNull())
    means = upto.select("year", "month", F.col("n").alias("contracts"), *[(F.col(c) / F.col("n")).alias(c) for c in ("y", "i", "h", *pairs)])
    moments = means.withColumns({p: F.col(p) - F.col(p[0]) * F.col(p[1]) for p in pairs})
    return plane_fits(moments, "y", "i", "h", FIT).select("year", "month", "contracts", *FIT)


def with_forecasts(legs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``legs`` of the months that have a forecast, which replaces historical volatility and enters the signals."""
    dated = legs.withColumns({"year": F.year("date"), "month": F.month("date")})
    fitted = dated.join(F.broadcast(forecasts), ["year", "month"]).withColumn(
        "hist_vola", F.col("a") + F.col("b") * F.col("imp_vola") + F.col("c") * F.col("hist_vola")
    )
    signals = {"signal": F.col("hist_vola") - F.col("imp_vola"), "signal_rel": ratio("hist_vola", "imp_vola")}
    return fitted.withColumns(signals).select(legs.columns)
