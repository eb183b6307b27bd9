"""Raw text exports, held as tables of lines, turned into typed rows.

One pass over the lines parses, checks and types them.  Broken lines are set
aside with their line numbers instead of stopping the import.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.functions.calendar import (
    parse_decimal,
    parse_dotted_date,
    parse_integer,
    parse_iso_date,
    parse_us_date,
    parse_year_month,
)
from straddlekit.session import written
from straddlekit.sources.sinks import replace_version

# Fields without which a line cannot be used.
QUOTE_REQUIRED = ("V1", "secid", "date", "exdate", "strike_price", "optionid")
STOCK_REQUIRED = ("PERMNO", "date")


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return parse_iso_date(text)
    if isinstance(kind, T.DoubleType):
        return parse_decimal(text)
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return parse_integer(text).try_cast(kind)
    return text


def typed_lines(lines: DataFrame, schema: T.StructType, required: tuple[str, ...], place: Sequence[str] = ()) -> DataFrame:
    """The fields of comma-separated ``lines`` (``line_no, line``) by ``schema``, and ``accepted``.

    Header lines go, wherever they stand.  An empty field or ``NA`` is NULL, and
    so is an unreadable number or date.  A line is accepted if it has exactly
    the fields of ``schema`` and none of the ``required`` ones is NULL.  The
    columns ``line_no`` and ``line`` are filled for rejected lines only.

    ``place`` names columns of ``lines`` that tell where a line stands.  They are
    kept, and with them the header lines, whose ``accepted`` is NULL.
    """
    names = schema.fieldNames()
    ddl = ", ".join([*(f"f{i} string" for i in range(len(names))), "broken string"])
    options = {"escape": '"', "columnNameOfCorruptRecord": "broken", "mode": "PERMISSIVE"}
    parsed = lines.select("line_no", "line", *place, F.from_csv("line", ddl, options).alias("__f"))
    fields = [F.col(f"__f.f{i}") for i in range(len(names))]
    header = reduce(lambda a, b: a & b, [f.eqNullSafe(F.lit(n)) for f, n in zip(fields, names)])
    typed = (parsed if place else parsed.where(~header)).select(
        "line_no",
        "line",
        *place,
        header.alias("__header"),
        (F.col("line").isNotNull() & F.col("__f.broken").isNull()).alias("__whole"),
        *[_typed(F.when(~f.isin("", "NA"), f), s.dataType).alias(s.name) for f, s in zip(fields, schema)],
    )
    accepted = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required], F.col("__whole"))
    rejected_only = [F.when(~accepted, F.col(c)).alias(c) for c in ("line_no", "line")]
    return typed.select(*names, *rejected_only, *place, F.when(~F.col("__header"), accepted).alias("accepted"))


def import_lines(
    spark: SparkSession, lines: DataFrame, schema: T.StructType, required: tuple[str, ...], place: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed rows and the rejected lines of an export to ``place``, and return both.

    One table holds the two parts in separate partitions, so the lines are read
    once.  A rerun replaces it.
    """
    rows = typed_lines(lines, schema, required)
    write = lambda to: rows.write.mode("overwrite").partitionBy("accepted").parquet(to)
    table = spark.read.schema(rows.schema).parquet(replace_version(spark, place, write))
    return table.where("accepted").select(*schema.fieldNames()), table.where("not accepted").select("line_no", "line")


def import_files(
    spark: SparkSession, paths: list[str], schema: T.StructType, required: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines (``line``) of CSV files, each with its ``file`` and ``file_line``.

    Spark reads a large file in splits, which do not know how many lines stand
    before them.  Every line is written once with its split and its place there.
    Running totals of the splits' lines then give the numbers, from 1.
    """
    place = ["file", "split", "at"]
    lines = spark.read.text(paths).select(
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
    )
    rows = written(typed_lines(lines, schema, required, place), "imported-files")
    splits = rows.groupBy("file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1
    starts = splits.select("file", "split", shift.alias("shift"))
    numbered = rows.join(starts, ["file", "split"]).withColumn("file_line", F.col("at") + F.col("shift"))
    return (
        numbered.where("accepted").select(*schema.fieldNames(), "file", "file_line"),
        numbered.where("not accepted").select("file", "file_line", "line"),
    )


def market_series(lines: DataFrame) -> DataFrame:
    """``series, date, value`` from the lines of the four market files (``file, line``).

    Each file has its own separator, date format and value field.  Lines that do
    not start with a date (headers, titles, annual rows, footers) give no row; a
    missing value is NULL.  The risk-free rate turns from percent into a fraction.
    """
    comma, semicolon = F.split("line", ","), F.split("line", ";")
    formats = {
        "sp500.csv": ("sp500", parse_iso_date(F.trim(comma[0])), parse_decimal(F.get(comma, F.lit(1)))),
        "vix.csv": ("vix", parse_us_date(F.trim(comma[0])), parse_decimal(F.get(comma, F.lit(4)))),
        "zz.csv": ("zz", parse_dotted_date(semicolon[0]), parse_decimal(F.get(semicolon, F.lit(1)))),
        "ff3.CSV": ("rf", parse_year_month(comma[0]), parse_decimal(F.get(comma, F.lit(4))) / 100.0),
    }
    row = F.lit(None)
    for file, (series, date, value) in formats.items():
        fields = F.struct(F.lit(series).alias("series"), date.alias("date"), value.alias("value"))
        row = F.when(F.col("file") == file, fields).otherwise(row)
    return lines.select(row.alias("__r")).select("__r.*").where("date is not null")
