"""Jobs on the raw option quotes: cleaning, first quotes, audits, exports.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input
tables registered as views under their own names; the test-suite compares
each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from straddlekit.operators import quotes
from straddlekit.plans import pipeline
from straddlekit.session import job_dir
from straddlekit.sources import CLEAN_QUOTE_SCHEMA, QUOTE_SCHEMA, read_option_quotes
from straddlekit.sources.sinks import read_csv, replace_and_read, replace_version, reshard, write_csv

RESHARD_FILES = 25

QUOTE_CLEANING_SQL = """
SELECT q.*,
       (best_offer + best_bid) / 2 AS mid,
       best_offer - best_bid AS spread,
       CAST(exdate - date AS INTEGER) AS diff
FROM option_quotes q
WHERE exdate - date BETWEEN 0 AND 40
  AND best_bid > 0
  AND best_offer - best_bid > 0
  AND open_interest > 0
"""

CONTRACT_FIRST_QUOTES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY optionid ORDER BY date, V1) AS rn
  FROM ({QUOTE_CLEANING_SQL}) c
) WHERE rn = 1
"""

QUOTE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM option_quotes"

QUOTE_REJECTION_COUNTS_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN exdate - date IS NULL OR exdate - date NOT BETWEEN 0 AND 40 THEN 'expiry_window'
    WHEN best_bid IS NULL OR best_bid <= 0 THEN 'no_bid'
    WHEN best_offer - best_bid IS NULL OR best_offer - best_bid <= 0 THEN 'no_spread'
    WHEN open_interest IS NULL OR open_interest <= 0 THEN 'no_open_interest'
    ELSE 'kept' END AS reason
  FROM option_quotes
) GROUP BY reason
"""

QUOTE_DUPLICATE_ROWS_SQL = """
SELECT V1, count(*) AS copies FROM option_quotes GROUP BY V1 HAVING count(*) > 1
"""

QUOTE_RESHARD_SQL = "SELECT * FROM option_quotes"

CLEAN_QUOTES_CSV_EXPORT_SQL = QUOTE_CLEANING_SQL

EXTREME_STRIKE_QUOTES_SQL = f"""
WITH f AS (SELECT *, CAST(month(date) AS INTEGER) AS month FROM ({CONTRACT_FIRST_QUOTES_SQL})),
b AS (
  SELECT ticker, month,
         min(strike_price) FILTER (WHERE cp_flag = 'C') AS min_call,
         max(strike_price) FILTER (WHERE cp_flag = 'P') AS max_put
  FROM f GROUP BY ticker, month
)
SELECT f.* FROM f JOIN b ON f.ticker IS NOT DISTINCT FROM b.ticker AND f.month = b.month
WHERE (f.cp_flag = 'C' AND f.strike_price = b.min_call)
   OR (f.cp_flag = 'P' AND f.strike_price = b.max_put)
"""

EXTREME_STRIKE_PAIRS_SQL = f"""
WITH e AS ({EXTREME_STRIKE_QUOTES_SQL}),
g AS (
  SELECT ticker, month FROM e GROUP BY ticker, month
  HAVING bool_or(cp_flag = 'C') AND bool_or(cp_flag = 'P')
)
SELECT e.* FROM e JOIN g ON e.ticker IS NOT DISTINCT FROM g.ticker AND e.month = g.month
"""


def quote_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Liquid quotes within 40 days of expiry with mid, spread and days to expiry.

    Reads the raw quotes with the declared 24-column schema and writes the
    cleaned table (a rerun replaces it whole).
    """
    return replace_and_read(spark, pipeline.cleaned(spark, base), job_dir(spark, "clean_quotes", base))


def contract_first_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each contract's earliest liquid quote, written as the first-quote table."""
    return replace_and_read(spark, pipeline.first(spark, base), job_dir(spark, "first_quotes", base))


def quote_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Raw quote rows, repeated rows included: a load check."""
    return quotes.row_count(read_option_quotes(spark, base))


def quote_rejection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw quotes per first failed liquidity rule, and the kept ones."""
    return quotes.rejection_counts(read_option_quotes(spark, base))


def quote_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Export rows present more than once, by ``V1``."""
    return quotes.duplicate_rows(read_option_quotes(spark, base))


def quote_reshard(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the raw quotes as 25 similar files, each with its own range of dates, and read them back."""
    raw = read_option_quotes(spark, base)
    write = lambda to: reshard(raw, to, RESHARD_FILES, cluster_by=["date", "ticker", "V1"])
    path = replace_version(spark, job_dir(spark, "quotes_resharded", base), write)
    return spark.read.schema(QUOTE_SCHEMA).parquet(path)


def clean_quotes_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the cleaned quotes as CSV with headers and read them back typed."""
    cleaned = pipeline.cleaned(spark, base)
    path = replace_version(spark, job_dir(spark, "clean_quotes_csv", base), lambda to: write_csv(cleaned, to))
    return read_csv(spark, path, CLEAN_QUOTE_SCHEMA)


def extreme_strike_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Lowest-strike calls and highest-strike puts per ticker and month number."""
    return quotes.extreme_strike_quotes(pipeline.first(spark, base))


def extreme_strike_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Extreme-strike quotes of ticker-months that have both a call and a put."""
    return quotes.extreme_strike_quotes(pipeline.first(spark, base), both_sides=True)
