"""A maintained table of first quotes that new quote batches are merged into.

The table is partitioned by the month a contract expires in, and holds each
contract's earliest liquid quote for that month.  A liquid quote is at most 40
days from expiry, so a day's batch touches two or three months; the others are
neither read nor written.

A merge replaces a month as a whole (see :mod:`straddlekit.sources.parts`).
Because an earliest quote stays the same however often it is merged, a stopped
merge can simply be done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.operators.quotes import CLEAN_QUOTE_COLUMNS, clean_quotes, pick_first
from straddlekit.sources.parts import read_parts, replace_parts
from straddlekit.sources.tables import CLEAN_QUOTE_SCHEMA

MONTH = "month"


def _expiry_month() -> Column:
    return F.date_format("exdate", "yyyy-MM")


def read_first_quote_table(spark: SparkSession, path: str) -> DataFrame:
    """Each contract's earliest liquid quote; no rows before the first merge.

    A contract whose quotes name several expiry months has a row in each, of
    which the earliest counts.
    """
    rows = read_parts(spark, path, MONTH, CLEAN_QUOTE_SCHEMA)
    return pick_first(rows, ["optionid"], ["date", "V1"], CLEAN_QUOTE_COLUMNS)


def merge_quotes(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge raw quotes ``batch`` into the first-quote table at ``path``, creating it if need be.

    A contract absent from the table is inserted; a table row is replaced
    when the batch holds an earlier eligible quote (by date, then ``V1``);
    otherwise it stays.  One merge at a time may run on a table.  The batch is
    read twice, first for its expiry months alone, and not kept in between.
    """
    liquid = clean_quotes(batch)
    # One short text for each expiry month in the batch; there are few dates to format.
    months = [row["month"] for row in liquid.select("exdate").distinct().select(_expiry_month().alias("month")).distinct().collect()]
    if not months:
        return
    rows = read_parts(spark, path, MONTH, CLEAN_QUOTE_SCHEMA, months).unionByName(liquid)
    first = pick_first(
        rows.withColumn("_month", F.trunc("exdate", "month")), ["optionid", "_month"], ["date", "V1"], CLEAN_QUOTE_COLUMNS
    )
    replace_parts(first.withColumn("month", _expiry_month()), path, MONTH, months)
