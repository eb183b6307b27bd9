"""Stock-price operators: typed scan, historical volatility, weekly sampling.

The daily stock file carries one row per security (PERMNO) and trading day.
Volatility is computed per *ticker*, as the research does, so a ticker reused
by two securities mixes them (see :func:`ticker_permno_overlaps`), and rows
without a ticker form one series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.calendar import parse_decimal, week_bucket
from straddlekit.operators.quotes import pick_first
from straddlekit.operators.rolling import rolling_stddev

# Rows in the historical-volatility window and the annualization factor.
VOLATILITY_WINDOW = 250
TRADING_DAYS = 250

WEEKLY_COLUMNS = ["date", "ticker", "price", "return", "hist_vola", "year", "week"]


def typed_equity(stock: DataFrame) -> DataFrame:
    """The stock file with research names and the return text read as a number.

    ``price`` keeps its sign (a negative price marks a bid/ask average);
    ``return`` is NULL for codes such as ``C`` or ``B`` and for empty text.
    """
    return stock.select(
        F.col("PERMNO").alias("permno"),
        F.col("date"),
        F.col("TICKER").alias("ticker"),
        F.col("COMNAM").alias("name"),
        F.col("PRC").alias("price"),
        parse_decimal("RET").alias("return"),
    )


def prepared_equity(stock: DataFrame, missing_tickers: bool = True) -> DataFrame:
    """Distinct daily rows with ``price`` = |PRC| and a numeric ``return``.

    Exact repeated rows count once; rows missing a price or a return go.  Rows
    without a ticker belong to unrelated securities that later steps treat as
    one series; ``missing_tickers=False`` leaves them out.
    The distinct runs on the five narrow columns needed later, never on the
    long company name.
    """
    rows = stock.select(
        F.col("PERMNO").alias("permno"),
        F.col("date"),
        F.col("TICKER").alias("ticker"),
        F.abs(F.col("PRC")).alias("price"),
        parse_decimal("RET").alias("return"),
    )
    if not missing_tickers:
        rows = rows.filter(F.col("ticker").isNotNull())
    return rows.filter(F.col("price").isNotNull() & F.col("return").isNotNull()).distinct()


def historical_volatility(prepared: DataFrame, width: int = VOLATILITY_WINDOW) -> DataFrame:
    """Per ticker, annualized stddev of the last ``width`` returns, daily.

    ``prepared`` is the output of :func:`prepared_equity`.  Ordered by date
    then PERMNO; NULL for a ticker's first ``width - 1`` rows.
    """
    out = rolling_stddev(prepared, ["ticker"], ["date", "permno"], "return", width, "__sd")
    return out.select(
        "permno", "date", "ticker", "price", "return",
        (F.col("__sd") * math.sqrt(TRADING_DAYS)).alias("hist_vola"),
    )


def daily_historical_volatility(stock: DataFrame, width: int = VOLATILITY_WINDOW) -> DataFrame:
    """:func:`historical_volatility` straight from the raw stock file."""
    return historical_volatility(prepared_equity(stock), width)


def weekly_first(daily: DataFrame) -> DataFrame:
    """First observation per ticker, year and week (earliest date, then PERMNO).

    Rows without a volatility value are dropped first.
    """
    d = daily.filter(F.col("hist_vola").isNotNull()).withColumns(
        {"year": F.year("date"), "week": week_bucket("date")}
    )
    return pick_first(d, ["ticker", "year", "week"], ["date", "permno"], WEEKLY_COLUMNS)


def equity_weekly_volatility(stock: DataFrame, width: int = VOLATILITY_WINDOW) -> DataFrame:
    """The weekly stock table: price, return and historical volatility."""
    return weekly_first(daily_historical_volatility(stock, width))


def missing_price_audit(stock: DataFrame) -> DataFrame:
    """Missing closing prices per ticker as stored; NULL ticker is one group."""
    return stock.groupBy(F.col("TICKER").alias("ticker")).agg(
        F.count_if(F.col("PRC").isNull()).alias("missing")
    )


def ticker_permno_overlaps(stock: DataFrame) -> DataFrame:
    """Tickers carried by two or more securities, one row per (ticker, permno)."""
    pairs = (
        stock.filter(F.col("TICKER").isNotNull())
        .groupBy(F.col("TICKER").alias("ticker"), F.col("PERMNO").alias("permno"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    per_ticker = Window.partitionBy("ticker")
    counted = pairs.withColumn("__n", F.count(F.lit(1)).over(per_ticker))
    return counted.filter(F.col("__n") >= 2).drop("__n")
