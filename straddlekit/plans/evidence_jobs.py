"""Jobs that ask whether the strategy earns more than luck, and where its contracts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straddlekit.operators import evidence, losses, portfolios, quotes, straddles
from straddlekit.plans import pipeline
from straddlekit.plans.equity_jobs import EQUITY_WEEKLY_VOLATILITY_SQL
from straddlekit.plans.export_jobs import quote_export_import, stock_export_import, study_straddles
from straddlekit.plans.quote_jobs import CONTRACT_FIRST_QUOTES_SQL
from straddlekit.plans.straddle_jobs import OPTION_LEGS_SQL, PORTFOLIO_MEMBERS_SQL, STRADDLES_SQL
from straddlekit.session import cut_lineage, job_dir
from straddlekit.sources import read_option_quotes
from straddlekit.sources.sinks import replace_and_read

CONTRACT_LOSSES_SQL = f"""
WITH e AS ({EQUITY_WEEKLY_VOLATILITY_SQL}),
priced AS (
  SELECT q.*, a.price, b.price AS ex_price,
         CASE WHEN cp_flag = 'C' THEN a.price / nullif(strike_price / 1000.0, 0)
              WHEN cp_flag = 'P' THEN strike_price / 1000.0 / nullif(a.price, 0) END AS moneyness
  FROM ({CONTRACT_FIRST_QUOTES_SQL}) q
  LEFT JOIN e a ON q.ticker IS NOT DISTINCT FROM a.ticker AND year(q.date) = a.year AND (dayofyear(q.date) - 1) // 7 + 1 = a.week
  LEFT JOIN e b ON q.ticker IS NOT DISTINCT FROM b.ticker AND year(q.exdate) = b.year AND (dayofyear(q.exdate) - 1) // 7 + 1 = b.week
),
listed AS (SELECT optionid, CAST(year(min(date)) AS INTEGER) AS year FROM option_quotes GROUP BY optionid),
fates AS (
  SELECT l.year, CASE
    WHEN p.optionid IS NULL THEN 'no_liquid_quote'
    WHEN p.impl_volatility IS NULL THEN 'no_implied_volatility'
    WHEN p.price IS NULL THEN 'no_entry_price'
    WHEN p.ex_price IS NULL THEN 'no_expiry_price'
    WHEN p.moneyness IS NULL OR p.moneyness NOT BETWEEN 0.9 AND 1.1 THEN 'far_from_money'
    WHEN p.optionid NOT IN (SELECT optionid FROM ({OPTION_LEGS_SQL})) THEN 'not_closest'
    WHEN (coalesce('=' || p.ticker, ''), year(p.date), month(p.date)) NOT IN (SELECT (coalesce('=' || ticker, ''), year, month) FROM ({STRADDLES_SQL})) THEN 'no_partner'
    WHEN (coalesce('=' || p.ticker, ''), year(p.date), month(p.date)) NOT IN (SELECT (coalesce('=' || ticker, ''), year, month) FROM ({PORTFOLIO_MEMBERS_SQL})) THEN 'not_chosen'
    ELSE 'chosen' END AS outcome
  FROM listed l LEFT JOIN priced p USING (optionid)
)
SELECT year, outcome, count(*) AS contracts FROM fates GROUP BY ALL
"""


def contract_losses(spark: SparkSession, base: str) -> DataFrame:
    """How many contracts of each year leave the study at each step, and how many reach a portfolio."""
    weekly = cut_lineage(spark, pipeline.weekly(spark, base))
    first = cut_lineage(spark, quotes.first_quotes(pipeline.cleaned(spark, base), columns=straddles.QUOTE_INPUTS))
    legs = cut_lineage(spark, straddles.option_legs(first, weekly))
    pairs = cut_lineage(spark, straddles.straddles(legs))
    members = portfolios.portfolio_members(portfolios.exclude_outliers(pairs))
    return losses.contract_losses(read_option_quotes(spark, base), straddles.attach_prices(first, weekly), legs, pairs, members)


def _exported_straddles(spark: SparkSession, base: str) -> DataFrame:
    return study_straddles(quote_export_import(spark, base), stock_export_import(spark, base))


def signal_premium(spark: SparkSession, base: str) -> DataFrame:
    """Whether the signal prices all straddles: a regression a month, averaged; the monthly fits are saved."""
    monthly = evidence.monthly_premiums(_exported_straddles(spark, base))
    return evidence.average_premiums(replace_and_read(spark, monthly, job_dir(spark, "monthly_premiums", base)))


def random_selection_test(spark: SparkSession, base: str) -> DataFrame:
    """How often straddles drawn at random each month would have earned as much as the strategy."""
    pairs = cut_lineage(spark, _exported_straddles(spark, base))
    return evidence.selection_test(portfolios.long_short(portfolios.backtest(pairs)), evidence.random_profits(pairs))
