"""Jobs that start from the raw text exports: import, strategy, evaluation and checks of it.

``<base>`` holds ``quote_export``, ``stock_export`` (``line_no, line``) and
``market_export`` (``line_no, file, line``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.functions.nulls import ratio
from straddlekit.operators import equity, market, performance, portfolios, quotes, regression, straddles
from straddlekit.plans.evaluation_jobs import performance_of
from straddlekit.session import cut_lineage, job_dir
from straddlekit.sources import QUOTE_SCHEMA, STOCK_SCHEMA, read_factor_monthly, read_table
from straddlekit.sources.exports import QUOTE_REQUIRED, STOCK_REQUIRED, import_lines, market_series
from straddlekit.sources.sinks import replace_and_read


def quote_export_import(spark: SparkSession, base: str) -> DataFrame:
    """The typed quote table from its text export; broken lines are kept apart, with their numbers."""
    lines = read_table(spark, base, "quote_export")
    return import_lines(spark, lines, QUOTE_SCHEMA, QUOTE_REQUIRED, job_dir(spark, "imported_quotes", base))[0]


def stock_export_import(spark: SparkSession, base: str) -> DataFrame:
    """The typed daily stock table from its text export, in the same way."""
    lines = read_table(spark, base, "stock_export")
    return import_lines(spark, lines, STOCK_SCHEMA, STOCK_REQUIRED, job_dir(spark, "imported_stock", base))[0]


def market_export_import(spark: SparkSession, base: str) -> DataFrame:
    """The four market files as one table of dated values."""
    return market_series(read_table(spark, base, "market_export"))


def _legs(raw_quotes: DataFrame, raw_stock: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Legs, weekly stock table and prepared daily rows."""
    prepared = cut_lineage(raw_stock.sparkSession, equity.prepared_equity(raw_stock))
    weekly = equity.weekly_first(equity.historical_volatility(prepared))
    first = quotes.first_quotes(quotes.clean_quotes(raw_quotes), columns=straddles.QUOTE_INPUTS)
    return straddles.option_legs(first, weekly), weekly, prepared


def study_straddles(raw_quotes: DataFrame, raw_stock: DataFrame) -> DataFrame:
    return portfolios.exclude_outliers(straddles.straddles(_legs(raw_quotes, raw_stock)[0]))


def export_strategy(spark: SparkSession, base: str) -> DataFrame:
    """The monthly long-short strategy from the quote and stock exports; date, value and return are saved."""
    pairs = study_straddles(quote_export_import(spark, base), stock_export_import(spark, base))
    full = replace_and_read(spark, portfolios.long_short(portfolios.backtest(pairs)), job_dir(spark, "export_strategy_full", base))
    replace_and_read(spark, full.select("date", "value", "return"), job_dir(spark, "export_strategy", base))
    return full


def export_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """All six exports to the regression table; factor panel, metrics and correlations are written too."""
    strategy = export_strategy(spark, base)
    values = cut_lineage(spark, market_export_import(spark, base))
    series = lambda name, column: values.where(F.col("series") == name).select("date", F.col("value").alias(column))
    levels = values.where("series != 'rf' and value is not null").withColumnRenamed("value", "level")
    factors = market.factors_of(levels, series("sp500", "sp500"), series("rf", "rf"))
    save = lambda df, name: replace_and_read(spark, df, job_dir(spark, f"export_{name}", base))
    # One row a month, whatever the size of the option data.
    panel = save(strategy.select("date", "value", "return").join(F.broadcast(factors), "date", "left"), "factor_panel")
    save(performance_of(panel, {"return": "return", "rf": "rf"}), "performance")
    observations = regression.factor_observations(panel, "return")
    save(regression.factor_correlations(observations), "correlations")
    return save(regression.regression_table(regression.factor_regressions(observations)), "regression_table")


def payoff_return_check(spark: SparkSession, base: str) -> DataFrame:
    """Legs whose payoff comes from a split, a spin-off or a reused ticker rather than from returns."""
    legs, weekly, prepared = _legs(quote_export_import(spark, base), stock_export_import(spark, base))
    return straddles.payoff_return_gaps(legs, cut_lineage(spark, weekly), prepared)


def portfolio_daily_value(spark: SparkSession, base: str) -> DataFrame:
    """What the High and Low portfolios are worth on every trading day until expiry."""
    raw_quotes = quote_export_import(spark, base)
    legs = cut_lineage(spark, _legs(raw_quotes, stock_export_import(spark, base))[0])
    members = portfolios.portfolio_members(portfolios.exclude_outliers(straddles.straddles(legs)))
    return portfolios.daily_values(members, legs, quotes.clean_quotes(raw_quotes))


def robustness_study(spark: SparkSession, base: str) -> DataFrame:
    """Risk and return of the strategy and of three variants that each change one choice.

    ``capital`` starts from a value of 1, ``known_tickers`` leaves out rows
    without a ticker, and ``net_signal`` ranks High by the relative signal after
    costs.
    """
    raw_quotes, raw_stock = quote_export_import(spark, base), stock_export_import(spark, base)
    pairs = cut_lineage(spark, study_straddles(raw_quotes, raw_stock))
    known = study_straddles(raw_quotes.where("ticker is not null"), raw_stock.where("TICKER is not null"))
    net = pairs.withColumn("net_signal", F.col("signal_rel") * (1.0 - ratio("spread", "mid")))
    monthly = portfolios.backtest(pairs)
    variants = {
        "reference": portfolios.long_short(monthly),
        "capital": portfolios.long_short(monthly, capital=1.0),
        "known_tickers": portfolios.long_short(portfolios.backtest(known)),
        "net_signal": portfolios.long_short(portfolios.backtest(net, high_by="net_signal")),
    }
    returns = reduce(DataFrame.union, [s.select(F.lit(v).alias("variant"), "date", F.col("return").alias("r")) for v, s in variants.items()])
    rf = market.monthly_rf(read_factor_monthly(spark, base))
    rows = cut_lineage(spark, returns.join(F.broadcast(rf), "date", "left"))
    arithmetic = performance.performance_metrics(rows, ["variant"], geometric=False)
    return performance.performance_metrics(rows, ["variant"]).join(
        arithmetic.select("variant", F.col("sharpe").alias("sharpe_arithmetic")), "variant"
    )
