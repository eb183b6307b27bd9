"""Monthly High/Low straddle portfolios and the long-short strategy.

Each month the straddles are ranked twice: *Low* holds the ``n`` with the
smallest ``low_by`` signal (implied volatility dear against history is a high
signal), *High* the ``n`` with the largest ``high_by`` signal.  A portfolio
holds one unit of each member, so its profit is premium-weighted.  The
strategy buys High and sells Low and is evaluated on relative profit.

Each side is ranked by its own ``row_number() <= n`` window per month.  In that
form Spark plans a partial top-``n`` (``WindowGroupLimit``) in every task
before the month shuffle, so a month ships at most ``n`` rows per task and
side, however many underlyings it lists.  Series windows (running value,
returns) hold one row per month and variant.

Totals are added exactly (see :func:`straddlekit.functions.nulls.exact_sum`):
when High and Low hold the same straddles -- a month with fewer than ``2n``
names -- their relative profits are then identical and the long-short profit
is exactly zero, instead of rounding noise that the monthly return (a change
of a running sum) would blow up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.calendar import month_stamp
from straddlekit.functions.nulls import exact_mean, exact_running_sum, exact_sum, null_safe_join, ratio

# Straddles removed by hand from the study: (ticker, date).  A straddle on that
# date with a missing ticker is removed too, as the original comparison does.
OUTLIERS = [("BHVN", "2022-09-26")]

# Members per side and the ranking columns of the study's main run.
PORTFOLIO_SIZE = 5
HIGH_BY = "signal_rel"
LOW_BY = "signal"

# Share of the average relative spread charged as transaction cost.
COST_SHARE = 0.5

RANKINGS = ["signal", "signal_rel"]

PORTFOLIO_COLUMNS = [
    "year", "month", "strat", "mid", "spread", "payoff", "hist_vola", "imp_vola",
    "signal", "signal_rel", "profit", "profit_rel",
]
STRATEGY_COLUMNS = ["date", "profit", "profit_tc", "spread", "value", "value_tc", "return", "return_tc"]


def exclude_outliers(straddles: DataFrame, outliers=OUTLIERS) -> DataFrame:
    """Drop the listed (ticker, date) straddles, and missing-ticker ones on those dates."""
    hits = [
        (F.col("date") == F.lit(d).cast("date")) & (F.col("ticker").isNull() | (F.col("ticker") == t))
        for t, d in outliers
    ]
    if not hits:
        return straddles
    return straddles.filter(~F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False)))


def _low_order(by: str):
    return [F.col(by).asc_nulls_last(), F.col("ticker").asc_nulls_last()]


def _high_order(by: str):
    return [F.col(by).desc_nulls_first(), F.col("ticker").desc_nulls_first()]


def _top_side(straddles: DataFrame, strat: str, order: list, n: int, extra: dict | None = None) -> DataFrame:
    """The first ``n`` straddles of each month in ``order``, tagged with the side."""
    month = Window.partitionBy("year", "month").orderBy(*order)
    ranked = straddles.withColumn("rank", F.row_number().over(month)).filter(F.col("rank") <= n)
    tags = {"strat": F.lit(strat), **(extra or {})}
    return ranked.select(*straddles.columns, *[v.alias(k) for k, v in tags.items()], "rank")


def portfolio_members(straddles: DataFrame, n: int = PORTFOLIO_SIZE, high_by: str = HIGH_BY, low_by: str = LOW_BY) -> DataFrame:
    """Each month's chosen straddles per side with their rank (1 = chosen first).

    High ranks by ``high_by`` descending (NULLs first, ties to the larger
    ticker), Low by ``low_by`` ascending (NULLs last, ties to the smaller
    ticker).  A month with fewer than ``n`` straddles uses them all, so a
    straddle can sit on both sides.
    """
    return _top_side(straddles, "High", _high_order(high_by), n).unionByName(
        _top_side(straddles, "Low", _low_order(low_by), n)
    )


def _portfolio_aggregates() -> list:
    return [
        exact_sum("mid").alias("mid"),
        ratio(exact_sum("spread"), exact_sum("mid")).alias("spread"),
        exact_sum("payoff").alias("payoff"),
        *[exact_mean(c).alias(c) for c in ("hist_vola", "imp_vola", "signal", "signal_rel")],
    ]


def _with_profit(p: DataFrame) -> DataFrame:
    return p.withColumns({"profit": F.col("payoff") - F.col("mid")}).withColumn(
        "profit_rel", ratio("profit", "mid")
    )


def aggregate_portfolios(members: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per month and side: summed premium and payoff, mean signals, profit."""
    keys = keys or []
    p = members.groupBy(*keys, "year", "month", "strat").agg(*_portfolio_aggregates())
    return _with_profit(p).select(*keys, *PORTFOLIO_COLUMNS)


def backtest(straddles: DataFrame, n: int = PORTFOLIO_SIZE, high_by: str = HIGH_BY, low_by: str = LOW_BY) -> DataFrame:
    """Monthly High and Low portfolios with profit and relative profit."""
    return aggregate_portfolios(portfolio_members(straddles, n, high_by, low_by))


def long_short(
    portfolios: DataFrame, keys: list[str] | None = None, cost_share: float = COST_SHARE, capital: float = 0.0
) -> DataFrame:
    """High-minus-Low relative profit per month, with costs, running value and return.

    ``value`` is ``capital`` plus the running sum of ``profit`` (NULL from the first
    missing profit on); ``return`` is its change against the previous month's
    value, or in the first month against ``capital``, and NULL when that is zero.
    """
    keys = keys or []
    high, low = F.col("strat") == "High", F.col("strat") == "Low"
    wide = portfolios.groupBy(*keys, "year", "month").agg(
        F.max(F.when(high, F.col("profit_rel"))).alias("__ph"),
        F.max(F.when(low, F.col("profit_rel"))).alias("__pl"),
        F.max(F.when(high, F.col("spread"))).alias("__sh"),
        F.max(F.when(low, F.col("spread"))).alias("__sl"),
    )
    monthly = wide.select(
        *keys,
        month_stamp("year", "month").alias("date"),
        (F.col("__ph") - F.col("__pl")).alias("profit"),
        ((F.col("__sh") + F.col("__sl")) / 2.0).alias("spread"),
    ).withColumn("profit_tc", F.col("profit") - cost_share * F.col("spread"))
    series = Window.partitionBy(*keys).orderBy("date")
    running = series.rowsBetween(Window.unboundedPreceding, 0)
    valued = monthly.withColumns(
        {
            "value": capital + exact_running_sum("profit", running),
            "value_tc": capital + exact_running_sum("profit_tc", running),
        }
    )
    before = lambda c: F.lag(c, 1, float(capital)).over(series)
    out = valued.withColumns(
        {
            "return": ratio(F.col("value") - before("value"), before("value")),
            "return_tc": ratio(F.col("value_tc") - before("value_tc"), before("value_tc")),
        }
    )
    return out.select(*keys, *STRATEGY_COLUMNS)


def profit_summary(portfolios: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Min, quartiles (linear interpolation), mean and max of relative profit per side."""
    keys = keys or []
    r = F.col("profit_rel")
    return (
        portfolios.groupBy(*keys, "strat")
        .agg(
            F.min(r).alias("min"),
            F.percentile(r, 0.25).alias("q1"),
            F.percentile(r, 0.5).alias("median"),
            F.avg(r).alias("mean"),
            F.percentile(r, 0.75).alias("q3"),
            F.max(r).alias("max"),
        )
    )


def portfolio_value_index(portfolios: DataFrame, base: float = 100.0, keys: list[str] | None = None) -> DataFrame:
    """``base`` plus the running sum of relative profit, per side over time."""
    keys = keys or []
    dated = portfolios.withColumn("date", month_stamp("year", "month"))
    running = Window.partitionBy(*keys, "strat").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return dated.select(*keys, "date", "strat", (F.lit(base) + exact_running_sum("profit_rel", running)).alias("value"))


def backtest_grid(straddles: DataFrame, sizes=range(1, 11), rankings=RANKINGS, cost_share: float = COST_SHARE) -> DataFrame:
    """The long-short strategy for every portfolio size and ranking choice, in one job.

    Each straddle is ranked once per side and ranking column (keeping the
    first ``max(sizes)``); it belongs to every variant whose size is at least
    its rank, which ``explode`` over a short integer sequence expresses
    without a join.  Portfolios are
    aggregated per (size, ranking, side) and then paired into every
    (high_by, low_by) combination.
    """
    sizes = list(sizes)
    top = max(sizes)
    sides_by = [
        _top_side(straddles, side, order(by), top, {"by": F.lit(by)})
        for by in rankings
        for side, order in (("High", _high_order), ("Low", _low_order))
    ]
    members = (
        reduce(DataFrame.unionByName, sides_by)
        .withColumn("n", F.explode(F.sequence(F.greatest(F.col("rank"), F.lit(min(sizes))), F.lit(top))))
        .filter(F.col("n").isin(sizes))
    )
    sides = _with_profit(members.groupBy("n", "by", "year", "month", "strat").agg(*_portfolio_aggregates()))
    other = F.array(*[F.lit(b) for b in rankings])
    paired = sides.select(
        "*", F.explode(other).alias("__other")
    ).select(
        "n", "year", "month", "strat", "profit_rel", "spread",
        F.when(F.col("strat") == "High", F.col("by")).otherwise(F.col("__other")).alias("high_by"),
        F.when(F.col("strat") == "Low", F.col("by")).otherwise(F.col("__other")).alias("low_by"),
    )
    return long_short(paired, ["n", "high_by", "low_by"], cost_share)


def ticker_straddle_returns(straddles: DataFrame) -> DataFrame:
    """Per underlying: each straddle's profit, relative profit and running total."""
    s = straddles.withColumns({"profit": F.col("payoff") - F.col("mid")}).withColumn(
        "profit_rel", ratio("profit", "mid")
    )
    running = Window.partitionBy("ticker").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return s.select(
        "year", "month", "ticker", "profit", "profit_rel",
        exact_running_sum("profit_rel", running).alias("cum_profit_rel"),
    )


def straddle_month_counts(straddles: DataFrame, members: DataFrame) -> DataFrame:
    """Straddles per month and how many tickers were chosen for both sides."""
    counts = straddles.groupBy("year", "month").agg(F.count(F.lit(1)).alias("straddles"))
    both = (
        members.groupBy("year", "month", "ticker")
        .agg(F.count_distinct("strat").alias("__sides"))
        .filter(F.col("__sides") == 2)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return counts.join(both, ["year", "month"], "left").select(
        "year", "month", "straddles", F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared")
    )


def portfolio_turnover(members: DataFrame) -> DataFrame:
    """Per month and side: members, members held the calendar month before, turnover.

    ``turnover`` is the share of a side's members that it did not hold in the
    previous calendar month; it is NULL when that side had no portfolio then.
    Members are matched by ticker (NULL is one name).  Both inputs of the
    joins hold at most ``2n`` rows per month.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    held = members.select("strat", "ticker", idx.alias("__i"))
    prior = held.select(
        F.col("strat").alias("__ps"), F.col("ticker").alias("__pt"), (F.col("__i") + 1).alias("__pi"), F.lit(1).alias("__kept")
    )
    flagged = held.join(
        prior,
        (F.col("strat") == F.col("__ps")) & F.col("ticker").eqNullSafe(F.col("__pt")) & (F.col("__i") == F.col("__pi")),
        "left",
    )
    sides = flagged.groupBy("__i", "strat").agg(
        F.count(F.lit(1)).alias("members"), F.count("__kept").alias("kept")
    )
    before = sides.select((F.col("__i") + 1).alias("__i"), F.col("strat"), F.lit(True).alias("__had"))
    out = sides.join(before, ["__i", "strat"], "left")
    return out.select(
        (F.floor(F.col("__i") / 12)).cast("int").alias("year"),
        (F.col("__i") % 12 + 1).cast("int").alias("month"),
        "strat",
        "members",
        "kept",
        F.when(F.col("__had"), 1.0 - F.col("kept") / F.col("members")).alias("turnover"),
    )


def industry_straddle_returns(straddles: DataFrame) -> DataFrame:
    """Per month and industry group: straddle count, premium, payoff and profits.

    ``profit_rel`` is premium-weighted like a portfolio's (one unit of every
    straddle of the group); ``mean_profit_rel`` is the plain mean of the
    straddles' own relative profits.  A missing value of one straddle makes
    the group's total missing.  A missing industry group is one group.
    """
    s = straddles.withColumn("__pr", ratio(F.col("payoff") - F.col("mid"), "mid"))
    g = s.groupBy("year", "month", "industry_group").agg(
        F.count(F.lit(1)).alias("straddles"),
        exact_sum("mid").alias("mid"),
        exact_sum("payoff").alias("payoff"),
        exact_mean("__pr").alias("mean_profit_rel"),
    )
    return g.select(
        "year", "month", "industry_group", "straddles", "mid", "payoff",
        (F.col("payoff") - F.col("mid")).alias("profit"),
        ratio(F.col("payoff") - F.col("mid"), "mid").alias("profit_rel"),
        "mean_profit_rel",
    )


def daily_values(members: DataFrame, legs: DataFrame, clean: DataFrame) -> DataFrame:
    """Value of the legs each side holds, on every day that has quotes: ``strat, date, legs, cost, value``.

    A chosen straddle's call and put are held from their quote date to the day
    before expiry.  ``cost`` sums what the open legs cost at entry; ``value`` sums
    their latest mid prices, a day's last row by ``V1`` counting.  A contract is
    quoted for some 40 days at most, so spreading each quote over the days until
    the next one adds a bounded number of rows.
    """
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    held = null_safe_join(
        members.select("strat", "ticker", "year", "month"),
        legs.select("ticker", *month, "optionid", F.col("exdate").alias("__end"), F.col("mid").alias("__cost")),
        ["ticker", "year", "month"],
        "inner",
    ).select("strat", "optionid", "__end", "__cost")
    last = clean.join(held.select("optionid").distinct(), "optionid", "left_semi").groupBy("optionid", "date").agg(
        F.max_by("mid", "V1").alias("__mid")
    )
    following = F.lead("date").over(Window.partitionBy("optionid").orderBy("date"))
    open_legs = (
        last.withColumn("__next", following)
        .join(held, "optionid")
        .where(F.col("date") < F.col("__end"))
        .withColumn("date", F.explode(F.sequence("date", F.date_sub(F.least("__next", "__end"), 1))))
    )
    return (
        open_legs.join(clean.select("date").distinct(), "date", "left_semi")
        .groupBy("strat", "date")
        .agg(F.count(F.lit(1)).alias("legs"), exact_sum("__cost").alias("cost"), exact_sum("__mid").alias("value"))
    )
