"""Jobs on the market files: date parsing, index volatility, monthly factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straddlekit.operators import market
from straddlekit.plans import pipeline
from straddlekit.sources import (
    read_alt_index_daily,
    read_factor_monthly,
    read_index_daily,
    read_vol_index_daily,
)

VIX_DATE_SCAN_SQL = r"""
SELECT CASE WHEN regexp_full_match(DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(DATE, '%m/%d/%Y')::DATE END AS date,
       CLOSE AS vix
FROM vol_index_daily
"""

ZZ_DATE_SCAN_SQL = r"""
SELECT CASE WHEN regexp_full_match(trim(date), '\d{1,2}\.\d{1,2}\.\d{4}') THEN try_strptime(trim(date), '%d.%m.%Y')::DATE END AS date,
       zz
FROM alt_index_daily
"""

MONTHLY_FACTOR_SCAN_SQL = """
SELECT make_date(CAST(substr(trim(period), 1, 4) AS INTEGER), CAST(substr(trim(period), 5, 2) AS INTEGER), 15) AS date,
       rf / 100 AS rf
FROM factor_monthly WHERE regexp_full_match(trim(period), '[0-9]{4}(0[1-9]|1[0-2])')
"""

INDEX_VOLATILITY_SQL = """
WITH s AS (SELECT date, sp500 FROM index_daily WHERE sp500 IS NOT NULL),
r AS (SELECT date, sp500, (sp500 - lag(sp500) OVER (ORDER BY date)) / nullif(lag(sp500) OVER (ORDER BY date), 0) AS return FROM s)
SELECT date, sp500, return,
       CASE WHEN count(return) OVER w = 250 THEN 100 * sqrt(250) * stddev_samp(return) OVER w END AS vola
FROM r WINDOW w AS (ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
"""

DAILY_SERIES_SQL = f"""
SELECT * FROM (
  SELECT 'sp500' AS series, date, sp500 AS level FROM index_daily
  UNION ALL SELECT 'vix', date, vix FROM ({VIX_DATE_SCAN_SQL})
  UNION ALL SELECT 'zz', date, zz FROM ({ZZ_DATE_SCAN_SQL})
) WHERE date IS NOT NULL AND level IS NOT NULL
"""

MID_MONTH_SAMPLES_SQL = f"""
SELECT series, make_date(CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), 15) AS date,
       date AS source_date, level
FROM (
  SELECT *, row_number() OVER (PARTITION BY series, year(date), month(date)
                               ORDER BY abs(day(date) - 15), date) AS rn
  FROM ({DAILY_SERIES_SQL})
) WHERE rn = 1
"""

MONTHLY_FACTORS_SQL = f"""
WITH s AS (
  SELECT *, (level - lag(level) OVER (PARTITION BY series ORDER BY date))
            / nullif(lag(level) OVER (PARTITION BY series ORDER BY date), 0) AS ret
  FROM ({MID_MONTH_SAMPLES_SQL})
),
w AS (
  SELECT date,
         max(ret) FILTER (WHERE series = 'sp500') AS sp500,
         max(source_date) FILTER (WHERE series = 'sp500') AS sp_day,
         max(level) FILTER (WHERE series = 'vix') AS vix,
         max(ret) FILTER (WHERE series = 'zz') AS zz
  FROM s GROUP BY date
),
v AS ({INDEX_VOLATILITY_SQL})
SELECT coalesce(w.date, rf.date) AS date, w.sp500, v.vola, w.vix, w.zz, rf.rf
FROM w LEFT JOIN v ON w.sp_day = v.date
FULL JOIN ({MONTHLY_FACTOR_SCAN_SQL}) rf ON w.date = rf.date
"""


def monthly_factor_panel_sql(strategy_sql: str) -> str:
    """DuckDB statement of the factor panel for the strategy rows of ``strategy_sql``."""
    return f"""
SELECT s.date, s.value, s.return, f.sp500, f.vola, f.vix, f.zz, f.rf
FROM ({strategy_sql}) s LEFT JOIN ({MONTHLY_FACTORS_SQL}) f ON s.date = f.date
"""


def vix_date_scan(spark: SparkSession, base: str) -> DataFrame:
    """The volatility index with month/day/year dates parsed."""
    return market.vix_levels(read_vol_index_daily(spark, base))


def zz_date_scan(spark: SparkSession, base: str) -> DataFrame:
    """The second index with trimmed day.month.year dates parsed."""
    return market.zz_levels(read_alt_index_daily(spark, base))


def monthly_factor_scan(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rows of the factor file with the risk-free rate as a fraction."""
    return market.monthly_rf(read_factor_monthly(spark, base))


def index_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Daily index returns and 250-day annualized volatility in percent."""
    return market.index_volatility(read_index_daily(spark, base))


def mid_month_samples(spark: SparkSession, base: str) -> DataFrame:
    """Each daily market series sampled once a month nearest the 15th."""
    return market.mid_month_samples(
        market.daily_series(
            read_index_daily(spark, base), read_vol_index_daily(spark, base), read_alt_index_daily(spark, base)
        )
    )


def factor_panel_from(spark: SparkSession, base: str, strategy: DataFrame) -> DataFrame:
    """Join a monthly strategy table with the market factors read from ``base``."""
    return market.monthly_factor_panel(
        strategy,
        read_index_daily(spark, base),
        read_vol_index_daily(spark, base),
        read_alt_index_daily(spark, base),
        read_factor_monthly(spark, base),
    )


def monthly_factor_panel(spark: SparkSession, base: str) -> DataFrame:
    """The long-short strategy months with index, volatility, zz and rf factors."""
    return factor_panel_from(spark, base, pipeline.strategy(spark, base))
