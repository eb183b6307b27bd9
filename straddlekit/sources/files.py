"""Readers for the study's raw text exports.

The research data arrives as CSV exports: the option quotes (possibly split
into numbered shards), the daily stock file, a semicolon-separated index file
with day.month.year dates, a volatility index with month/day/year dates, and
a monthly factor file with a text preamble, a section title, annual rows and a
footer.  Each reader declares its schema so no file is scanned twice to infer
types, and empty fields and ``NA`` read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.functions.calendar import parse_dotted_date, parse_us_date, parse_year_month
from straddlekit.sources.tables import FACTOR_SCHEMA, conform

FACTOR_DDL = "period string, mkt_rf double, smb double, hml double, rf double"

CSV_READ = {"header": "true", "nullValue": "NA", "escape": '"', "mode": "PERMISSIVE", "emptyValue": ""}


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """A CSV export with a header; types are inferred only when no schema is given."""
    reader = spark.read.options(**CSV_READ)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_shards(spark: SparkSession, paths: str | list[str], schema: T.StructType, shard_col: str | None = None) -> DataFrame:
    """Numbered CSV shards (a list or a glob) read as one table.

    With ``shard_col`` each row carries the file it came from, so per-shard
    results can be reproduced.
    """
    df = scan_csv(spark, paths, schema)
    if shard_col:
        df = df.withColumn(shard_col, F.col("_metadata.file_path"))
    return df


def scan_typed_stock(spark: SparkSession, path: str) -> DataFrame:
    """The daily stock export with ISO dates; the return stays text for
    :func:`straddlekit.operators.equity.typed_equity` to read as a number."""
    raw = scan_csv(spark, path, T.StructType([T.StructField(f, T.StringType()) for f in ("PERMNO", "date", "TICKER", "COMNAM", "PRC", "RET")]))
    return raw.select(
        F.col("PERMNO").try_cast("long").alias("PERMNO"),
        F.try_to_date("date", "yyyy-MM-dd").alias("date"),
        "TICKER",
        "COMNAM",
        F.col("PRC").try_cast("double").alias("PRC"),
        "RET",
    )


def scan_delimited_index(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The second index: ``sep``-separated, trimmed fields, day.month.year dates."""
    df = (
        spark.read.options(header="true", sep=sep, ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true", nullValue="NA")
        .schema("date string, zz string")
        .csv(path)
    )
    return df.select(parse_dotted_date("date").alias("date"), F.col("zz").try_cast("double").alias("zz"))


def scan_us_dated_index(spark: SparkSession, path: str) -> DataFrame:
    """The volatility index export with month/day/year dates: ``date, vix``."""
    df = scan_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in ("DATE", "OPEN", "HIGH", "LOW", "CLOSE")]))
    return df.select(parse_us_date("DATE").alias("date"), F.col("CLOSE").try_cast("double").alias("vix"))


def scan_monthly_factor_file(spark: SparkSession, path: str) -> DataFrame:
    """The monthly factor text file as ``period, mkt_rf, smb, hml, rf`` rows.

    Preamble lines, the section title, annual rows and the footer are skipped
    by keeping only lines that start with a ``yyyymm`` period; ``date`` (the
    15th of the month) is added.
    """
    lines = spark.read.text(path).filter(F.col("value").rlike(r"^\s*\d{6}\s*,"))
    parsed = lines.select(F.from_csv("value", FACTOR_DDL).alias("r")).select("r.*")
    return conform(parsed, FACTOR_SCHEMA).withColumn("date", parse_year_month("period"))
