"""End-to-end jobs that write every stage and resume after a stop.

Each stage is written as a Parquet table below the job's output folder, and
then marked with a digest of the study's input files.  A stage with the mark of
the present inputs is read instead of recomputed, so a job started again after
a stop (or a lost driver) resumes from its last complete stage.  Any other stage
is rewritten: no table is left partial or doubled, or made from older inputs.  Reading each written stage
back also cuts the lineage: later stages never recompute from raw files.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit import __version__
from straddlekit.operators import equity, portfolios, quotes, regression, straddles
from straddlekit.plans.evaluation_jobs import performance_of
from straddlekit.plans.market_jobs import factor_panel_from
from straddlekit.session import cut_lineage, job_dir
from straddlekit.sources import read_option_quotes, read_stock_prices
from straddlekit.sources.sinks import add_mark, files_below, is_complete, qualified, write_table


Stage = Callable[[str, Callable[[], DataFrame]], DataFrame]


def check_output(spark: SparkSession, base: str, out_dir: str) -> None:
    """Refuse an output folder inside the input folder."""
    if f"{qualified(spark, out_dir)}/".startswith(f"{qualified(spark, base)}/"):
        raise ValueError(f"output folder {out_dir} lies inside the input folder {base}")


def _stages(spark: SparkSession, out_dir: str, inputs: list[str]) -> Stage:
    """A function that builds a named stage, or reads it where it was built from the same inputs."""
    mark = f"_inputs-{hashlib.sha256(chr(10).join([__version__, *inputs]).encode()).hexdigest()[:32]}"

    def stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = os.path.join(out_dir, name)
        if not is_complete(spark, path, mark):
            write_table(build(), path)
            add_mark(spark, path, mark)
        return spark.read.parquet(path)

    return stage


def _table_files(spark: SparkSession, base: str, tables: list[str]) -> list[str]:
    return [file for table in tables for file in files_below(spark, os.path.join(base, f"{table}.parquet"))]


def _content(df: DataFrame) -> str:
    """A digest of the rows of ``df``, in any order."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return str(tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first()))


def run_straddle_study(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Raw quotes and stock prices in ``base`` to the long-short strategy.

    Writes ``clean_quotes``, ``first_quotes``, ``equity_weekly``, ``legs``,
    ``straddles``, ``portfolios``, ``strategy_full`` (all strategy columns)
    and ``strategy`` (date, value, return) below ``out_dir`` and returns the
    strategy rows.
    """
    check_output(spark, base, out_dir)
    stage = _stages(spark, out_dir, _table_files(spark, base, ["option_quotes", "stock_prices"]))
    clean = stage("clean_quotes", lambda: quotes.clean_quotes(read_option_quotes(spark, base)))
    first = stage("first_quotes", lambda: quotes.first_quotes(clean))
    weekly = stage(
        "equity_weekly",
        lambda: equity.weekly_first(
            equity.historical_volatility(cut_lineage(spark, equity.prepared_equity(read_stock_prices(spark, base))))
        ),
    )
    legs = stage("legs", lambda: straddles.option_legs(first, weekly))
    pairs = stage("straddles", lambda: straddles.straddles(legs))
    ports = stage("portfolios", lambda: portfolios.backtest(portfolios.exclude_outliers(pairs)))
    strategy = stage("strategy_full", lambda: portfolios.long_short(ports))
    stage("strategy", lambda: strategy.select("date", "value", "return"))
    return strategy


def run_performance_study(spark: SparkSession, base: str, strategy: DataFrame, out_dir: str) -> DataFrame:
    """Evaluate a strategy table against the market files in ``base``.

    Writes ``factor_panel``, ``performance``, ``regressions``,
    ``regression_table`` and ``correlations`` below ``out_dir`` and returns
    the regression table.
    """
    check_output(spark, base, out_dir)
    market = _table_files(spark, base, ["index_daily", "vol_index_daily", "alt_index_daily", "factor_monthly"])
    stage = _stages(spark, out_dir, [*market, _content(strategy)])
    panel = stage(
        "factor_panel",
        lambda: factor_panel_from(spark, base, strategy).join(strategy.select("date", "return_tc"), "date", "left"),
    )
    stage("performance", lambda: performance_of(panel, {"return": "return", "rf": "rf"}))
    obs = regression.factor_observations(panel, "return")
    fits = stage("regressions", lambda: regression.factor_regressions(obs))
    table = stage("regression_table", lambda: regression.regression_table(fits))
    stage("correlations", lambda: regression.factor_correlations(obs))
    return table


def straddle_study(spark: SparkSession, base: str) -> DataFrame:
    """The straddle study in its lasting folder, returning the strategy rows."""
    return run_straddle_study(spark, base, job_dir(spark, "straddle_study", base))


def performance_study(spark: SparkSession, base: str) -> DataFrame:
    """The straddle study followed by its evaluation, returning the regression table."""
    out = job_dir(spark, "performance_study", base)
    strategy = run_straddle_study(spark, base, os.path.join(out, "strategy"))
    return run_performance_study(spark, base, strategy, os.path.join(out, "evaluation"))

