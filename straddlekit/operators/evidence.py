"""Is the strategy's profit more than luck?

Two views of the same table of straddles.  A regression across each month's
straddles shows whether the signal prices all of them, not only the extreme ones
that the portfolios hold.  Portfolios drawn at random show how often luck alone
earns as much as the strategy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.functions.nulls import ratio
from straddlekit.functions.stats import t_two_sided_p
from straddlekit.operators.portfolios import PORTFOLIO_SIZE
from straddlekit.operators.regression import plane_fits

TERMS = ["intercept", "signal_rel", "cost"]
RUNS = 20_000
SAME = 1e-9


def monthly_premiums(pairs: DataFrame, least: int = 4) -> DataFrame:
    """``year, month, straddles`` and the coefficients of ``profit_rel = intercept + signal_rel + cost``.

    One least-squares fit a month over straddles that have all three values;
    ``cost`` is the spread as a share of the price.  Months with fewer than
    ``least`` of them, or without a unique solution, are left out.
    """
    rows = pairs.select(
        "year", "month", ratio(F.col("payoff") - F.col("mid"), "mid").alias("y"), F.col("signal_rel").alias("s"), ratio("spread", "mid").alias("c")
    ).dropna(subset=["y", "s", "c"])
    moments = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("straddles"),
        *[F.avg(v).alias(v) for v in "ysc"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("ss", "cc", "sc", "sy", "cy")],
    )
    return plane_fits(moments.where(F.col("straddles") >= least), "y", "s", "c", TERMS).select("year", "month", "straddles", *TERMS)


def average_premiums(monthly: DataFrame) -> DataFrame:
    """``term, months, estimate, std_error, t, p_value``: the mean of each coefficient over the months.

    Every month weighs the same.  The error comes from how much the months
    differ; what is undefined with few months is NULL.
    """
    sums = monthly.agg(
        F.count(F.lit(1)).alias("months"),
        *[F.struct(F.lit(t).alias("term"), F.avg(t).alias("estimate"), F.stddev_samp(t).alias("spread")).alias(t) for t in TERMS],
    )
    terms = sums.select("months", F.explode(F.array(*TERMS)).alias("of")).select("of.*", "months")
    errors = terms.withColumn("std_error", F.col("spread") / F.sqrt("months"))
    tested = errors.withColumn("t", ratio("estimate", "std_error"))
    return tested.select("term", "months", "estimate", "std_error", "t", t_two_sided_p(F.col("t"), F.col("months") - 1).alias("p_value"))


def _drawn(rng: np.random.Generator, total: int, n: int, runs: int) -> np.ndarray:
    """``runs`` rows of ``n`` different positions below ``total``, each set equally likely."""
    picks = np.empty((runs, 0), np.int64)
    for k in range(min(n, total)):
        # Count among the positions that are still free, by stepping over those taken.
        pick = rng.integers(0, total - k, runs)
        for taken in np.sort(picks, axis=1).T:
            pick += pick >= taken
        picks = np.column_stack((picks, pick))
    return picks


def random_profits(pairs: DataFrame, n: int = PORTFOLIO_SIZE, runs: int = RUNS) -> DataFrame:
    """``year, month, profits``: the long-short profit of ``runs`` random strategies in each month.

    High and Low each hold ``n`` straddles drawn at random, or all if there are
    fewer.  A month is one group with two numbers for each underlying.  Draws
    depend on the month alone, so that a repeated task gives the same ones.
    """

    def draw(key: tuple[int, int], month: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([int(k) for k in key])
        month = month.sort_values(["mid", "payoff"])
        mid, payoff = month["mid"].to_numpy(float), month["payoff"].to_numpy(float)
        sides = []
        for _ in range(2):
            # Sorted, so that equal portfolios add up to equal sums.
            picks = np.sort(_drawn(rng, len(month), n, runs), axis=1)
            price = mid[picks].sum(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                sides.append((payoff[picks].sum(axis=1) - price) / price)
        return pd.DataFrame({"year": [key[0]], "month": [key[1]], "profits": [sides[0] - sides[1]]})

    rows = pairs.select("year", "month", "mid", "payoff")
    return rows.groupBy("year", "month").applyInPandas(draw, "year int, month int, profits array<double>")


def selection_test(strategy: DataFrame, random: DataFrame) -> DataFrame:
    """``period, months, observed, random_stddev, p_value`` for each year and for ``all`` months.

    ``strategy`` has ``date, profit``.  ``p_value`` is the share of random
    strategies whose mean monthly profit is at least the observed one.
    """
    periods = lambda year: F.explode(F.array(F.date_format(F.make_date(year, F.lit(1), F.lit(1)), "yyyy"), F.lit("all"))).alias("period")
    observed = (
        strategy.select(periods(F.year("date")), "profit").groupBy("period").agg(F.count(F.lit(1)).alias("months"), F.avg("profit").alias("observed"))
    )
    means = (
        random.select("year", F.posexplode("profits").alias("run", "profit"))
        .select(periods(F.col("year")), "run", F.when(~F.isnan("profit"), F.col("profit")).alias("profit"))
        .groupBy("period", "run")
        .agg(F.avg("profit").alias("mean"))
    )
    reached = (F.col("mean") > F.col("observed") - SAME).cast("double")
    # One row a year, whatever the number of straddles.
    return (
        means.join(F.broadcast(observed), "period")
        .groupBy("period", "months", "observed")
        .agg(F.stddev_pop("mean").alias("random_stddev"), F.avg(reached).alias("p_value"))
    )
