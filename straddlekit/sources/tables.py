"""Declared schemas and typed readers for the input tables.

Each input is read once with a fixed ``StructType`` instead of inferring types
per file.  The readers only project and cast, so Catalyst still prunes columns
and pushes filters into the Parquet scan of whatever query follows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 24 columns of the raw end-of-day option quote export, in export order.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("V1", T.LongType()),
        T.StructField("secid", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exdate", T.DateType()),
        T.StructField("cp_flag", T.StringType()),
        T.StructField("strike_price", T.LongType()),
        T.StructField("best_bid", T.DoubleType()),
        T.StructField("best_offer", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("open_interest", T.LongType()),
        T.StructField("impl_volatility", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("vega", T.DoubleType()),
        T.StructField("theta", T.DoubleType()),
        T.StructField("optionid", T.LongType()),
        T.StructField("ss_flag", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("sic", T.IntegerType()),
        T.StructField("index_flag", T.IntegerType()),
        T.StructField("industry_group", T.IntegerType()),
        T.StructField("issuer", T.StringType()),
        T.StructField("exercise_style", T.StringType()),
    ]
)

# Cleaned quotes: the raw columns, then mid price, bid-offer spread and days
# to expiry.
CLEAN_QUOTE_SCHEMA = T.StructType(
    QUOTE_SCHEMA.fields
    + [
        T.StructField("mid", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("diff", T.IntegerType()),
    ]
)

# Daily stock file with the raw export names.
STOCK_SCHEMA = T.StructType(
    [
        T.StructField("PERMNO", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("TICKER", T.StringType()),
        T.StructField("COMNAM", T.StringType()),
        T.StructField("PRC", T.DoubleType()),
        T.StructField("RET", T.StringType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("sp500", T.DoubleType())]
)

VOL_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("DATE", T.StringType()),
        T.StructField("OPEN", T.DoubleType()),
        T.StructField("HIGH", T.DoubleType()),
        T.StructField("LOW", T.DoubleType()),
        T.StructField("CLOSE", T.DoubleType()),
    ]
)

ALT_INDEX_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("zz", T.DoubleType())]
)

FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("mkt_rf", T.DoubleType()),
        T.StructField("smb", T.DoubleType()),
        T.StructField("hml", T.DoubleType()),
        T.StructField("rf", T.DoubleType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet table ``name`` below ``base``, conformed to ``schema``."""
    df = spark.read.parquet(table_path(base, name))
    return conform(df, schema) if schema is not None else df


def read_option_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "option_quotes", QUOTE_SCHEMA)


def read_stock_prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_prices", STOCK_SCHEMA)


def read_index_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "index_daily", INDEX_SCHEMA)


def read_vol_index_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vol_index_daily", VOL_INDEX_SCHEMA)


def read_alt_index_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alt_index_daily", ALT_INDEX_SCHEMA)


def read_factor_monthly(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "factor_monthly", FACTOR_SCHEMA)
