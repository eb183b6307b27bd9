"""Jobs on the daily stock file: typed scan, volatility panels, audits, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.functions.calendar import distance_to_mid_month, month_stamp
from straddlekit.functions.nulls import ratio
from straddlekit.operators import equity
from straddlekit.operators.market import monthly_rf
from straddlekit.operators.performance import performance_metrics, METRICS
from straddlekit.operators.quotes import pick_first
from straddlekit.plans import pipeline
from straddlekit.session import job_dir
from straddlekit.sources import read_factor_monthly, read_stock_prices
from straddlekit.sources.sinks import replace_and_read

from pyspark.sql import Window

# Text of a return that reads as a decimal number (DuckDB regular expression).
RETURN_NUMBER_SQL = r"""CASE WHEN regexp_full_match(trim(RET), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN CAST(trim(RET) AS DOUBLE) END"""

EQUITY_TYPED_SCAN_SQL = f"""
SELECT PERMNO AS permno, date, TICKER AS ticker, COMNAM AS name, PRC AS price,
       {RETURN_NUMBER_SQL} AS return
FROM stock_prices
"""

DAILY_HISTORICAL_VOLATILITY_SQL = f"""
WITH e AS (
  SELECT DISTINCT PERMNO AS permno, date, TICKER AS ticker, abs(PRC) AS price, {RETURN_NUMBER_SQL} AS return
  FROM stock_prices
), f AS (SELECT * FROM e WHERE price IS NOT NULL AND return IS NOT NULL)
SELECT permno, date, ticker, price, return,
       CASE WHEN count(return) OVER w = 250 THEN stddev_samp(return) OVER w * sqrt(250) END AS hist_vola
FROM f
WINDOW w AS (PARTITION BY ticker ORDER BY date, permno ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
"""

EQUITY_WEEKLY_VOLATILITY_SQL = f"""
WITH d AS ({DAILY_HISTORICAL_VOLATILITY_SQL}),
w AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week
  FROM d WHERE hist_vola IS NOT NULL
)
SELECT date, ticker, price, return, hist_vola, year, week FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, year, week ORDER BY date, permno) AS rn FROM w
) WHERE rn = 1
"""

MISSING_PRICE_AUDIT_SQL = """
SELECT TICKER AS ticker, count(*) FILTER (WHERE PRC IS NULL) AS missing FROM stock_prices GROUP BY TICKER
"""

TICKER_PERMNO_OVERLAPS_SQL = """
WITH p AS (
  SELECT TICKER AS ticker, PERMNO AS permno, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
  FROM stock_prices WHERE TICKER IS NOT NULL GROUP BY TICKER, PERMNO
)
SELECT * FROM p WHERE ticker IN (SELECT ticker FROM p GROUP BY ticker HAVING count(*) >= 2)
"""

TICKER_PERFORMANCE_SQL = """
WITH s AS (SELECT DISTINCT PERMNO, date, PRC FROM stock_prices WHERE PRC IS NOT NULL),
m AS (
  SELECT permno, y, mo, price FROM (
    SELECT PERMNO AS permno, year(date) AS y, month(date) AS mo, abs(PRC) AS price,
           row_number() OVER (PARTITION BY PERMNO, year(date), month(date)
                              ORDER BY abs(day(date) - 15), date) AS rn
    FROM s) WHERE rn = 1
),
r AS (
  SELECT permno, make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 15) AS date,
         (price - lag(price) OVER w) / nullif(lag(price) OVER w, 0) AS r
  FROM m WINDOW w AS (PARTITION BY permno ORDER BY y, mo)
),
rf AS (
  SELECT make_date(CAST(substr(trim(period), 1, 4) AS INTEGER), CAST(substr(trim(period), 5, 2) AS INTEGER), 15) AS date,
         rf / 100 AS rf
  FROM factor_monthly WHERE regexp_full_match(trim(period), '[0-9]{4}(0[1-9]|1[0-2])')
),
v AS (
  SELECT r.*, rf.rf,
         product(1 + r.r) OVER (PARTITION BY permno ORDER BY r.date ROWS UNBOUNDED PRECEDING) AS wealth
  FROM r LEFT JOIN rf ON r.date = rf.date WHERE r.r IS NOT NULL
),
d AS (
  SELECT *, 1 - wealth / greatest(1.0, max(wealth) OVER (PARTITION BY permno ORDER BY date ROWS UNBOUNDED PRECEDING)) AS dd
  FROM v
),
a AS (
  SELECT permno, count(r) AS n, product(1 + r) AS p, stddev_samp(r) AS sd, max(dd) AS mdd,
         product(1 + r - rf) FILTER (WHERE rf IS NOT NULL) AS pex,
         count(*) FILTER (WHERE rf IS NOT NULL) AS nex
  FROM d GROUP BY permno
),
x AS (
  SELECT permno, n,
         CASE WHEN n > 0 THEN pow(p, 12.0 / n) - 1 END AS ar,
         sd * sqrt(12) AS asd,
         mdd,
         CASE WHEN nex > 0 THEN pow(pex, 12.0 / nex) - 1 END AS arx
  FROM a
)
SELECT k.permno, CAST(coalesce(x.n, 0) AS BIGINT) AS n,
       CASE WHEN isnan(x.ar) OR isinf(x.ar) THEN NULL ELSE x.ar END AS annualized_return,
       x.asd AS annualized_stddev, x.mdd AS max_drawdown,
       CASE WHEN isnan(x.arx) OR x.asd IS NULL OR x.asd = 0 THEN NULL ELSE x.arx / x.asd END AS sharpe
FROM (SELECT DISTINCT permno FROM m) k LEFT JOIN x ON k.permno = x.permno
"""


def equity_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    """The stock file under research names, return read as a number."""
    return equity.typed_equity(read_stock_prices(spark, base))


def missing_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing closing prices per ticker."""
    return equity.missing_price_audit(read_stock_prices(spark, base))


def daily_historical_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Daily 250-return historical volatility per ticker, the full panel."""
    return pipeline.daily_volatility(spark, base)


def equity_weekly_volatility(spark: SparkSession, base: str) -> DataFrame:
    """The weekly stock table, written and returned."""
    return replace_and_read(spark, pipeline.weekly(spark, base), job_dir(spark, "equity_weekly", base))


def ticker_permno_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Tickers shared by several securities, with each pair's date range."""
    return equity.ticker_permno_overlaps(read_stock_prices(spark, base))


def monthly_stock_returns(stock: DataFrame) -> DataFrame:
    """Per security, month-over-month returns of prices sampled nearest the 15th.

    Exact repeats and rows without a price go first; ``date`` is the month
    stamp (the 15th).  The first sampled month of a security has a NULL return.
    """
    s = (
        stock.filter(F.col("PRC").isNotNull())
        .select(F.col("PERMNO").alias("permno"), "date", F.abs("PRC").alias("price"))
        .distinct()
        .withColumns({"__y": F.year("date"), "__m": F.month("date"), "__dist": distance_to_mid_month("date")})
    )
    picked = pick_first(s, ["permno", "__y", "__m"], ["__dist", "date"], ["permno", "__y", "__m", "price"])
    monthly = picked.select("permno", month_stamp("__y", "__m").alias("date"), "price")
    series = Window.partitionBy("permno").orderBy("date")
    prev = F.lag("price").over(series)
    return monthly.withColumn("r", ratio(F.col("price") - prev, prev))


def ticker_performance(spark: SparkSession, base: str) -> DataFrame:
    """Return, volatility, drawdown and Sharpe ratio of every security at once.

    One grouped job over all securities: the strategy's own metrics applied to
    monthly stock returns, with the monthly risk-free rate.
    """
    r = monthly_stock_returns(read_stock_prices(spark, base))
    rf = F.broadcast(monthly_rf(read_factor_monthly(spark, base)))
    joined = r.join(rf, "date", "left")
    return performance_metrics(joined, ["permno"], r="r", rf="rf").select("permno", "n", *METRICS)
