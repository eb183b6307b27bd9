"""The strategy from the text exports, with only what was known when buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.functions.calendar import month_stamp
from straddlekit.operators import equity, foresight, portfolios, quotes, straddles, volatility
from straddlekit.plans.export_jobs import quote_export_import, stock_export_import
from straddlekit.session import cut_lineage, job_dir
from straddlekit.sources.sinks import replace_and_read


def _daily(spark: SparkSession, base: str) -> DataFrame:
    prepared = cut_lineage(spark, equity.prepared_equity(stock_export_import(spark, base)))
    return cut_lineage(spark, equity.historical_volatility(prepared))


def tradeable_strategy(spark: SparkSession, base: str) -> DataFrame:
    """The strategy when every choice is made on a month's last trading day; the chosen straddles are saved."""
    daily = _daily(spark, base)
    contracts = foresight.contracts_on_decision_days(quotes.clean_quotes(quote_export_import(spark, base)), daily)
    near = straddles.with_signals(contracts).where(F.col("moneyness").between(*straddles.MONEYNESS_BAND))
    pairs = cut_lineage(spark, portfolios.exclude_outliers(straddles.straddles(straddles.closest_legs(near))))
    members = replace_and_read(spark, portfolios.portfolio_members(pairs), job_dir(spark, "tradeable_members", base))
    counts = pairs.groupBy(month_stamp("year", "month").alias("date")).agg(F.count(F.lit(1)).alias("straddles"))
    strategy = portfolios.long_short(portfolios.aggregate_portfolios(members))
    return strategy.join(counts, "date").select("date", "straddles", "profit", "profit_tc", "value", "value_tc")


def forecast_strategy(spark: SparkSession, base: str) -> DataFrame:
    """The strategy on a volatility forecast fitted to past outcomes; the monthly fits are saved."""
    daily = _daily(spark, base)
    first = cut_lineage(spark, quotes.first_quotes(quotes.clean_quotes(quote_export_import(spark, base)), columns=straddles.QUOTE_INPUTS))
    legs = cut_lineage(spark, straddles.option_legs(first, equity.weekly_first(daily)))
    months = legs.select(F.year("date").alias("year"), F.month("date").alias("month"))
    fits = foresight.monthly_forecasts(volatility.contract_volatilities(first, daily, keep=["exdate"]), months)
    fits = replace_and_read(spark, fits, job_dir(spark, "volatility_fits", base))
    pairs = portfolios.exclude_outliers(straddles.straddles(foresight.with_forecasts(legs, fits)))
    strategy = portfolios.long_short(portfolios.backtest(pairs))
    dated = fits.select(month_stamp("year", "month").alias("date"), "contracts", *foresight.FIT)
    return strategy.join(F.broadcast(dated), "date").select("date", "contracts", *foresight.FIT, "profit", "profit_tc", "value")
