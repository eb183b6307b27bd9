"""The straddle study's stages as lazily composed DataFrames.

``quotes -> clean -> first quotes``  and  ``stock -> weekly volatility`` meet
in the option legs, which pair into straddles, which are ranked into monthly
portfolios and a long-short strategy.  Nothing here runs until an action; the
plans below compose into one Catalyst plan per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straddlekit.operators import equity, portfolios, quotes, straddles
from straddlekit.session import cut_lineage
from straddlekit.sources import read_option_quotes, read_stock_prices


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    return quotes.clean_quotes(read_option_quotes(spark, base))


def first(spark: SparkSession, base: str) -> DataFrame:
    return quotes.first_quotes(cleaned(spark, base))


def prepared_stock(spark: SparkSession, base: str) -> DataFrame:
    """Distinct, typed daily stock rows, checkpointed: the rolling volatility
    reads them in several branches."""
    return cut_lineage(spark, equity.prepared_equity(read_stock_prices(spark, base)))


def daily_volatility(spark: SparkSession, base: str) -> DataFrame:
    return equity.historical_volatility(prepared_stock(spark, base))


def weekly(spark: SparkSession, base: str) -> DataFrame:
    return equity.weekly_first(daily_volatility(spark, base))


def legs(spark: SparkSession, base: str) -> DataFrame:
    entries = quotes.first_quotes(cleaned(spark, base), columns=straddles.QUOTE_INPUTS)
    return straddles.option_legs(entries, weekly(spark, base))


def straddle_table(spark: SparkSession, base: str) -> DataFrame:
    return straddles.straddles(legs(spark, base))


def study_straddles(spark: SparkSession, base: str) -> DataFrame:
    """Straddles entering the backtest: the hand-removed outlier excluded.

    Every portfolio side ranks this table in its own branch; adaptive
    execution reuses the branches' identical shuffles, so it is computed once
    per job."""
    return portfolios.exclude_outliers(straddle_table(spark, base))


def monthly_portfolios(spark: SparkSession, base: str) -> DataFrame:
    return portfolios.backtest(study_straddles(spark, base))


def strategy(spark: SparkSession, base: str) -> DataFrame:
    return portfolios.long_short(monthly_portfolios(spark, base))
