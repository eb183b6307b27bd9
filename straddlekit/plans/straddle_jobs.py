"""Jobs from option legs to the long-short strategy and its backtest variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straddlekit.operators import portfolios, quotes
from straddlekit.operators import straddles as straddle_ops
from straddlekit.plans import pipeline
from straddlekit.plans.equity_jobs import EQUITY_WEEKLY_VOLATILITY_SQL
from straddlekit.plans.quote_jobs import CONTRACT_FIRST_QUOTES_SQL
from straddlekit.session import job_dir
from straddlekit.sources.sinks import replace_and_read

PRICED_CONTRACTS_SQL = f"""
WITH q AS ({CONTRACT_FIRST_QUOTES_SQL}),
e AS ({EQUITY_WEEKLY_VOLATILITY_SQL}),
j AS (
  SELECT q.*, e1.price, e1.hist_vola, e2.price AS ex_price,
         q.strike_price / 1000.0 AS strike, q.impl_volatility AS imp_vola
  FROM q
  JOIN e e1 ON q.ticker IS NOT DISTINCT FROM e1.ticker AND year(q.date) = e1.year
           AND (dayofyear(q.date) - 1) // 7 + 1 = e1.week
  JOIN e e2 ON q.ticker IS NOT DISTINCT FROM e2.ticker AND year(q.exdate) = e2.year
           AND (dayofyear(q.exdate) - 1) // 7 + 1 = e2.week
  WHERE q.impl_volatility IS NOT NULL AND q.strike_price IS NOT NULL
)
SELECT *, hist_vola - imp_vola AS signal, hist_vola / nullif(imp_vola, 0) AS signal_rel,
       CASE WHEN cp_flag = 'C' THEN price / nullif(strike, 0)
            WHEN cp_flag = 'P' THEN strike / nullif(price, 0) END AS moneyness
FROM j
"""

OPTION_LEGS_SQL = f"""
WITH s AS ({PRICED_CONTRACTS_SQL}),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, cp_flag, year(date), month(date)
                                 ORDER BY abs(moneyness - 1), optionid) AS rn
    FROM s WHERE moneyness BETWEEN 0.9 AND 1.1
  ) WHERE rn = 1
),
o AS (
  SELECT *, CASE WHEN cp_flag = 'C' THEN ex_price - strike WHEN cp_flag = 'P' THEN strike - ex_price END AS raw_payoff
  FROM p
)
SELECT symbol, optionid, ticker, issuer, industry_group, cp_flag, date, exdate, mid, spread, strike,
       price, ex_price, CASE WHEN raw_payoff < 0 THEN 0.0 ELSE raw_payoff END AS payoff, moneyness,
       hist_vola, imp_vola, delta, gamma, vega, theta, signal, signal_rel
FROM o
"""


def _strict(agg: str, col: str) -> str:
    return f"CASE WHEN count({col}) = count(*) THEN {agg}({col}) END"


def _exact(agg: str, col: str) -> str:
    return f"CASE WHEN count({col}) = count(*) THEN CAST({agg}(CAST({col} AS DECIMAL(38,18))) AS DOUBLE) END"


def _exact_running(col: str, window: str) -> str:
    return (
        f"CASE WHEN count({col}) OVER {window} = count(*) OVER {window} "
        f"THEN CAST(sum(CAST({col} AS DECIMAL(38,18))) OVER {window} AS DOUBLE) END"
    )


STRADDLES_SQL = f"""
WITH l AS (SELECT *, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m FROM ({OPTION_LEGS_SQL}))
SELECT y AS year, m AS month, ticker,
       max(issuer) FILTER (WHERE cp_flag = 'C') AS issuer,
       max(industry_group) FILTER (WHERE cp_flag = 'C') AS industry_group,
       max(date) FILTER (WHERE cp_flag = 'C') AS date,
       max(exdate) FILTER (WHERE cp_flag = 'C') AS exdate,
       {_strict('sum', 'mid')} AS mid, {_strict('sum', 'spread')} AS spread,
       {_strict('avg', 'strike')} AS strike, {_strict('sum', 'payoff')} AS payoff,
       {_strict('avg', 'hist_vola')} AS hist_vola, {_strict('avg', 'imp_vola')} AS imp_vola,
       {_strict('sum', 'delta')} AS delta, {_strict('sum', 'gamma')} AS gamma,
       {_strict('sum', 'vega')} AS vega, {_strict('sum', 'theta')} AS theta,
       {_strict('avg', 'signal')} AS signal, {_strict('avg', 'signal_rel')} AS signal_rel
FROM l GROUP BY y, m, ticker HAVING count(*) > 1
"""

STUDY_STRADDLES_SQL = f"""
SELECT * FROM ({STRADDLES_SQL})
WHERE NOT coalesce(date = DATE '2022-09-26' AND (ticker = 'BHVN' OR ticker IS NULL), false)
"""


def members_sql(n: int = 5, high_by: str = "signal_rel", low_by: str = "signal") -> str:
    """DuckDB statement of :func:`portfolios.portfolio_members` with all straddle columns."""
    return f"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY year, month ORDER BY {high_by} DESC NULLS FIRST, ticker DESC NULLS FIRST) AS hr,
    row_number() OVER (PARTITION BY year, month ORDER BY {low_by} ASC NULLS LAST, ticker ASC NULLS LAST) AS lr
  FROM ({STUDY_STRADDLES_SQL})
)
SELECT * EXCLUDE (hr, lr), 'High' AS strat, CAST(hr AS INTEGER) AS rank FROM r WHERE hr <= {n}
UNION ALL
SELECT * EXCLUDE (hr, lr), 'Low' AS strat, CAST(lr AS INTEGER) AS rank FROM r WHERE lr <= {n}
"""


def _portfolio_sql(members: str, keys: str = "") -> str:
    return f"""
SELECT {keys} year, month, strat, mid, spread, payoff, hist_vola, imp_vola, signal, signal_rel,
       payoff - mid AS profit, (payoff - mid) / nullif(mid, 0) AS profit_rel
FROM (
  SELECT {keys} year, month, strat,
         {_exact('sum', 'mid')} AS mid,
         {_exact('sum', 'spread')} / nullif({_exact('sum', 'mid')}, 0) AS spread,
         {_exact('sum', 'payoff')} AS payoff,
         {_exact('avg', 'hist_vola')} AS hist_vola, {_exact('avg', 'imp_vola')} AS imp_vola,
         {_exact('avg', 'signal')} AS signal, {_exact('avg', 'signal_rel')} AS signal_rel
  FROM ({members}) GROUP BY {keys} year, month, strat
)
"""


def _strategy_sql(portfolio: str, keys: list[str] | None = None) -> str:
    keys = keys or []
    k = "".join(f"{c}, " for c in keys)
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"""
WITH w AS (
  SELECT {k} make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 15) AS date,
         max(profit_rel) FILTER (WHERE strat = 'High') - max(profit_rel) FILTER (WHERE strat = 'Low') AS profit,
         (max(spread) FILTER (WHERE strat = 'High') + max(spread) FILTER (WHERE strat = 'Low')) / 2 AS spread
  FROM ({portfolio}) GROUP BY {k} year, month
),
c AS (SELECT *, profit - 0.5 * spread AS profit_tc FROM w),
v AS (
  SELECT *,
    {_exact_running('profit', 'r')} AS value,
    {_exact_running('profit_tc', 'r')} AS value_tc
  FROM c WINDOW r AS ({part} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT {k} date, profit, profit_tc, spread, value, value_tc,
       (value - lag(value) OVER o) / nullif(lag(value) OVER o, 0) AS return,
       (value_tc - lag(value_tc) OVER o) / nullif(lag(value_tc) OVER o, 0) AS return_tc
FROM v WINDOW o AS ({part} ORDER BY date)
"""


PORTFOLIO_MEMBERS_SQL = f"""
SELECT year, month, strat, rank, ticker, signal, signal_rel, mid, payoff FROM ({members_sql()})
"""
MONTHLY_PORTFOLIOS_SQL = _portfolio_sql(members_sql())
SYMMETRIC_BACKTEST_SQL = _portfolio_sql(members_sql(low_by="signal_rel"))
LONG_SHORT_STRATEGY_SQL = _strategy_sql(MONTHLY_PORTFOLIOS_SQL)

PROFIT_SUMMARY_SQL = f"""
SELECT strat, min(profit_rel) AS min, quantile_cont(profit_rel, 0.25) AS q1,
       quantile_cont(profit_rel, 0.5) AS median, avg(profit_rel) AS mean,
       quantile_cont(profit_rel, 0.75) AS q3, max(profit_rel) AS max
FROM ({MONTHLY_PORTFOLIOS_SQL}) WHERE profit_rel IS NOT NULL GROUP BY strat
"""

PORTFOLIO_VALUE_INDEX_SQL = f"""
SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 15) AS date, strat,
       100 + {_exact_running('profit_rel', 'r')} AS value
FROM ({MONTHLY_PORTFOLIOS_SQL})
WINDOW r AS (PARTITION BY strat ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TICKER_STRADDLE_RETURNS_SQL = f"""
SELECT year, month, ticker, profit, profit_rel, {_exact_running('profit_rel', 'r')} AS cum_profit_rel
FROM (SELECT *, payoff - mid AS profit, (payoff - mid) / nullif(mid, 0) AS profit_rel FROM ({STRADDLES_SQL}))
WINDOW r AS (PARTITION BY ticker ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STRADDLE_MONTH_COUNTS_SQL = f"""
WITH c AS (SELECT year, month, count(*) AS straddles FROM ({STRADDLES_SQL}) GROUP BY year, month),
m AS (SELECT year, month, ticker FROM ({PORTFOLIO_MEMBERS_SQL}) GROUP BY year, month, ticker
      HAVING count(DISTINCT strat) = 2),
s AS (SELECT year, month, count(*) AS shared FROM m GROUP BY year, month)
SELECT c.year, c.month, c.straddles, CAST(coalesce(s.shared, 0) AS BIGINT) AS shared
FROM c LEFT JOIN s ON c.year = s.year AND c.month = s.month
"""


PORTFOLIO_TURNOVER_SQL = f"""
WITH h AS (SELECT strat, ticker, year * 12 + month - 1 AS i FROM ({members_sql()})),
f AS (
  SELECT h.i, h.strat, count(*) AS members, count(p.i) AS kept
  FROM h LEFT JOIN h p ON p.strat = h.strat AND p.ticker IS NOT DISTINCT FROM h.ticker AND p.i + 1 = h.i
  GROUP BY h.i, h.strat
)
SELECT CAST(f.i // 12 AS INTEGER) AS year, CAST(f.i % 12 + 1 AS INTEGER) AS month, f.strat,
       f.members, f.kept,
       CASE WHEN b.i IS NOT NULL THEN 1.0 - f.kept / f.members END AS turnover
FROM f LEFT JOIN f b ON b.strat = f.strat AND b.i + 1 = f.i
"""

INDUSTRY_STRADDLE_RETURNS_SQL = f"""
SELECT year, month, industry_group, straddles, mid, payoff, payoff - mid AS profit,
       (payoff - mid) / nullif(mid, 0) AS profit_rel, mean_profit_rel
FROM (
  SELECT year, month, industry_group, count(*) AS straddles,
         {_exact('sum', 'mid')} AS mid, {_exact('sum', 'payoff')} AS payoff,
         {_exact('avg', 'pr')} AS mean_profit_rel
  FROM (SELECT *, (payoff - mid) / nullif(mid, 0) AS pr FROM ({STUDY_STRADDLES_SQL}))
  GROUP BY year, month, industry_group
)
"""

STRADDLE_LEGS_BY_MONEYNESS_SQL = f"""
WITH t AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, cp_flag, ticker,
         min(abs(moneyness - 1)) FILTER (WHERE moneyness BETWEEN 0.9 AND 1.1) AS dist
  FROM ({PRICED_CONTRACTS_SQL}) GROUP BY ALL
)
SELECT year, month, cp_flag, count(*) AS priced, count(dist) AS with_leg,
       1.0 - count(dist) / count(*) AS empty_share, avg(dist) AS mean_distance, max(dist) AS max_distance
FROM t GROUP BY year, month, cp_flag
"""

def _grid_sides_sql() -> str:
    ranks = []
    for by in ("signal", "signal_rel"):
        ranks.append(f"row_number() OVER (PARTITION BY year, month ORDER BY {by} DESC NULLS FIRST, ticker DESC NULLS FIRST) AS h_{by}")
        ranks.append(f"row_number() OVER (PARTITION BY year, month ORDER BY {by} ASC NULLS LAST, ticker ASC NULLS LAST) AS l_{by}")
    r = f"SELECT *, {', '.join(ranks)} FROM ({STUDY_STRADDLES_SQL})"
    parts = []
    for side, tag in (("High", "h"), ("Low", "l")):
        for by in ("signal", "signal_rel"):
            parts.append(
                f"SELECT t.n, '{side}' AS strat, '{by}' AS rank_by, r.* FROM ({r}) r, range(1, 11) t(n) WHERE r.{tag}_{by} <= t.n"
            )
    return " UNION ALL ".join(parts)


BACKTEST_GRID_SQL = f"""
WITH a AS ({_portfolio_sql(_grid_sides_sql(), keys="n, rank_by,")}),
p AS (
  SELECT h.n, h.rank_by AS high_by, l.rank_by AS low_by, h.year, h.month, 'High' AS strat, h.profit_rel, h.spread
  FROM a h JOIN a l ON h.n = l.n AND h.year = l.year AND h.month = l.month
  WHERE h.strat = 'High' AND l.strat = 'Low'
  UNION ALL
  SELECT h.n, h.rank_by, l.rank_by, l.year, l.month, 'Low', l.profit_rel, l.spread
  FROM a h JOIN a l ON h.n = l.n AND h.year = l.year AND h.month = l.month
  WHERE h.strat = 'High' AND l.strat = 'Low'
)
SELECT CAST(n AS INTEGER) AS n, high_by, low_by, date, profit, profit_tc, spread, value, value_tc, return, return_tc
FROM ({_strategy_sql('SELECT * FROM p', ['n', 'high_by', 'low_by'])})
"""


def option_legs(spark: SparkSession, base: str) -> DataFrame:
    """Closest at-the-money call and put per underlying and month, with payoff."""
    return pipeline.legs(spark, base)


def straddles(spark: SparkSession, base: str) -> DataFrame:
    """Monthly straddles; the legs table and the straddle table are both written."""
    legs = replace_and_read(spark, pipeline.legs(spark, base), job_dir(spark, "legs", base))
    return replace_and_read(spark, straddle_ops.straddles(legs), job_dir(spark, "straddles", base))


def monthly_portfolios(spark: SparkSession, base: str) -> DataFrame:
    """Each month's five dearest (High) and five cheapest (Low) straddles, aggregated."""
    return pipeline.monthly_portfolios(spark, base)


def portfolio_members(spark: SparkSession, base: str) -> DataFrame:
    """The straddles chosen for each side each month, with their rank."""
    m = portfolios.portfolio_members(pipeline.study_straddles(spark, base))
    return m.select("year", "month", "strat", "rank", "ticker", "signal", "signal_rel", "mid", "payoff")


def long_short_strategy(spark: SparkSession, base: str) -> DataFrame:
    """The monthly long-short strategy; its date, value and return are written."""
    s = replace_and_read(spark, pipeline.strategy(spark, base), job_dir(spark, "strategy_full", base))
    replace_and_read(spark, s.select("date", "value", "return"), job_dir(spark, "strategy", base))
    return s


def profit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of monthly relative profit per side."""
    return portfolios.profit_summary(pipeline.monthly_portfolios(spark, base))


def portfolio_value_index(spark: SparkSession, base: str) -> DataFrame:
    """Value of each side over time, starting at 100."""
    return portfolios.portfolio_value_index(pipeline.monthly_portfolios(spark, base))


def symmetric_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Portfolios with both sides ranked by relative signal."""
    return portfolios.backtest(pipeline.study_straddles(spark, base), low_by="signal_rel")


def backtest_grid(spark: SparkSession, base: str) -> DataFrame:
    """The long-short strategy for sizes 1-10 and every ranking pair."""
    return portfolios.backtest_grid(pipeline.study_straddles(spark, base))


def ticker_straddle_returns(spark: SparkSession, base: str) -> DataFrame:
    """Each underlying's straddle profits and their running total."""
    return portfolios.ticker_straddle_returns(pipeline.straddle_table(spark, base))


def straddle_month_counts(spark: SparkSession, base: str) -> DataFrame:
    """Straddles per month and tickers chosen for both sides."""
    s = pipeline.straddle_table(spark, base)
    members = portfolios.portfolio_members(portfolios.exclude_outliers(s))
    return portfolios.straddle_month_counts(s, members)


def portfolio_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Share of each side's members replaced from one month to the next."""
    return portfolios.portfolio_turnover(portfolios.portfolio_members(pipeline.study_straddles(spark, base)))


def industry_straddle_returns(spark: SparkSession, base: str) -> DataFrame:
    """The study's straddle profits per month and industry group."""
    return portfolios.industry_straddle_returns(pipeline.study_straddles(spark, base))


def straddle_legs_by_moneyness(spark: SparkSession, base: str) -> DataFrame:
    """Underlyings per month and option type with and without a contract near the money."""
    entries = quotes.first_quotes(pipeline.cleaned(spark, base), columns=straddle_ops.QUOTE_INPUTS)
    return straddle_ops.band_coverage(entries, pipeline.weekly(spark, base))
