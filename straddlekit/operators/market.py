"""Market series: index volatility, mid-month samples and the monthly factor panel.

The four market files are small and of fixed size (one row per trading day or
month over the study period), so windows over a single series are cheap and
the monthly factor table (one row per month) is safe to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.calendar import (
    distance_to_mid_month,
    month_stamp,
    parse_dotted_date,
    parse_us_date,
    parse_year_month,
)
from straddlekit.functions.nulls import ratio
from straddlekit.operators.quotes import pick_first
from straddlekit.operators.rolling import rolling_stddev

INDEX_VOLATILITY_WINDOW = 250
TRADING_DAYS = 250

PANEL_COLUMNS = ["date", "value", "return", "sp500", "vola", "vix", "zz", "rf"]


def vix_levels(vol_index: DataFrame) -> DataFrame:
    """Volatility index with month/day/year dates parsed: ``date, vix``."""
    return vol_index.select(parse_us_date("DATE").alias("date"), F.col("CLOSE").alias("vix"))


def zz_levels(alt_index: DataFrame) -> DataFrame:
    """Second index with trimmed day.month.year dates parsed: ``date, zz``."""
    return alt_index.select(parse_dotted_date("date").alias("date"), F.col("zz"))


def monthly_rf(factors: DataFrame) -> DataFrame:
    """Monthly risk-free rate as a fraction, stamped on the 15th: ``date, rf``.

    Only ``yyyymm`` rows are kept; titles, annual rows and footers go.
    """
    return (
        factors.select(parse_year_month("period").alias("date"), (F.col("rf") / 100.0).alias("rf"))
        .filter(F.col("date").isNotNull())
    )


def simple_return(col: str, window: Window):
    """``(x - previous x) / previous x``; NULL on the first row or a zero base."""
    prev = F.lag(col).over(window)
    return ratio(F.col(col) - prev, prev)


def index_volatility(index_daily: DataFrame, width: int = INDEX_VOLATILITY_WINDOW) -> DataFrame:
    """Daily index return and its rolling volatility, annualized, in percent.

    Days with a missing level are dropped first.  ``vola`` needs ``width``
    returns, so the first value falls on row ``width + 1``.
    """
    levels = index_daily.filter(F.col("sp500").isNotNull()).select("date", "sp500")
    returns = levels.withColumn("return", simple_return("sp500", Window.orderBy("date")))
    out = rolling_stddev(returns, [], ["date"], "return", width, "__sd")
    return out.select("date", "sp500", "return", (100.0 * math.sqrt(TRADING_DAYS) * F.col("__sd")).alias("vola"))


def daily_series(index_daily: DataFrame, vol_index: DataFrame, alt_index: DataFrame) -> DataFrame:
    """The three daily market series stacked as ``series, date, level``.

    Rows with a missing level or an unparsed date are dropped.
    """
    sp = index_daily.select(F.lit("sp500").alias("series"), "date", F.col("sp500").alias("level"))
    vx = vix_levels(vol_index).select(F.lit("vix").alias("series"), "date", F.col("vix").alias("level"))
    zz = zz_levels(alt_index).select(F.lit("zz").alias("series"), "date", F.col("zz").alias("level"))
    return sp.unionByName(vx).unionByName(zz).filter(F.col("date").isNotNull() & F.col("level").isNotNull())


def mid_month_samples(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series and month the row nearest the 15th (ties: earlier), stamped the 15th."""
    keys = keys if keys is not None else ["series"]
    d = daily.withColumns({"__y": F.year("date"), "__m": F.month("date"), "__dist": distance_to_mid_month("date")})
    picked = pick_first(d, [*keys, "__y", "__m"], ["__dist", "date"], [*keys, "__y", "__m", "date", "level"])
    return picked.select(
        *keys, month_stamp("__y", "__m").alias("date"), F.col("date").alias("source_date"), "level"
    )


def monthly_factors(
    index_daily: DataFrame, vol_index: DataFrame, alt_index: DataFrame, factors: DataFrame
) -> DataFrame:
    """One row per month: index return, index volatility, vix level, zz return, rf.

    ``sp500`` and ``zz`` are returns between consecutive sampled months;
    ``vola`` is the daily index volatility on the sampled index day.
    """
    return factors_of(daily_series(index_daily, vol_index, alt_index), index_daily, monthly_rf(factors))


def factors_of(levels: DataFrame, index_daily: DataFrame, rf: DataFrame) -> DataFrame:
    """:func:`monthly_factors` from typed ``series, date, level`` rows and a monthly ``date, rf`` table."""
    samples = mid_month_samples(levels)
    per_series = Window.partitionBy("series").orderBy("date")
    samples = samples.withColumn("__ret", simple_return("level", per_series))
    is_sp, is_vix, is_zz = (F.col("series") == s for s in ("sp500", "vix", "zz"))
    wide = samples.groupBy("date").agg(
        F.max(F.when(is_sp, F.col("__ret"))).alias("sp500"),
        F.max(F.when(is_sp, F.col("source_date"))).alias("__sp_day"),
        F.max(F.when(is_vix, F.col("level"))).alias("vix"),
        F.max(F.when(is_zz, F.col("__ret"))).alias("zz"),
    )
    vola = index_volatility(index_daily).select(F.col("date").alias("__sp_day"), "vola")
    with_vola = wide.join(vola, "__sp_day", "left")
    months = with_vola.join(rf, "date", "full")
    return months.select("date", "sp500", "vola", "vix", "zz", "rf")


def monthly_factor_panel(
    strategy: DataFrame,
    index_daily: DataFrame,
    vol_index: DataFrame,
    alt_index: DataFrame,
    factors: DataFrame,
) -> DataFrame:
    """Strategy months with their market factors; unmatched months keep NULLs.

    The factor table has at most one row per calendar month of the market
    files, a bound independent of the option data, so it is broadcast.
    """
    f = monthly_factors(index_daily, vol_index, alt_index, factors)
    return strategy.select("date", "value", "return").join(F.broadcast(f), "date", "left").select(*PANEL_COLUMNS)
