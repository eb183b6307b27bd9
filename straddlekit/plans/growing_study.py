"""The straddle study over quotes and prices that keep arriving.

Each delivery is merged into the first-quote table and the weekly stock table.
Legs, straddles and portfolios are kept by the month in which the straddle is
bought.  A month notes the versions of the parts it was computed from, and is
computed again once one of them is newer; its neighbours stay as they are.  The
strategy, one row a month, is added up anew each time.

Deliveries may be stopped at any point and repeated.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.operators import portfolios, straddles
from straddlekit.operators.quotes import clean_quotes, pick_first
from straddlekit.plans.first_quote_table import merge_quotes
from straddlekit.plans.studies import check_output
from straddlekit.plans.weekly_stock_table import WEEKLY_SCHEMA, merge_stock, read_weekly_table
from straddlekit.sources.batches import append_batches, appended_batches, read_batches
from straddlekit.sources.parts import list_parts, read_parts, replace_parts
from straddlekit.sources.sinks import add_mark, current_version, files_below, matching_paths, replace_and_read
from straddlekit.sources.tables import CLEAN_QUOTE_SCHEMA, QUOTE_SCHEMA, STOCK_SCHEMA, conform

MONTH = "month"
# A quote is liquid up to 40 days before expiry, so expiry lies at most two months after entry.
# The week of a day can start in the month before.
EXPIRY_MONTHS = range(0, 3)
WEEK_MONTHS = range(-1, 3)
REVISION_COLUMNS = ["delivery", "date", "profit", "profit_tc", "value", "previous_profit"]
REVISION_SCHEMA = "delivery int, date date, profit double, profit_tc double, value double, previous_profit double"


def _shifted(month: str, by: int) -> str:
    year, number = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + by, 12)
    return f"{year:04d}-{number + 1:02d}"


def _around(months: set[str], steps: range) -> set[str]:
    return {_shifted(month, by) for month in months for by in steps}


def _entry_month(df: DataFrame) -> DataFrame:
    """Add the part of a leg, straddle or portfolio: the month it is bought in."""
    if "year" in df.columns:
        return df.withColumn("part", F.format_string("%04d-%02d", "year", "month"))
    return df.withColumn("part", F.date_format("date", "yyyy-MM"))


def _schema(spark: SparkSession, name: str) -> T.StructType:
    legs = straddles.option_legs(spark.createDataFrame([], CLEAN_QUOTE_SCHEMA), spark.createDataFrame([], WEEKLY_SCHEMA))
    pairs = straddles.straddles(legs)
    return {"legs": legs, "straddles": pairs, "portfolios": portfolios.backtest(pairs)}[name].schema


def read_study_table(spark: SparkSession, place: str, name: str, months: Iterable[str] | None = None) -> DataFrame:
    """The rows of ``legs``, ``straddles`` or ``portfolios`` as they stand, of all or some months of entry."""
    return read_parts(spark, f"{place}/{name}", "part", _schema(spark, name), months)


def _inputs(spark: SparkSession, place: str) -> dict[str, str]:
    """For each month of entry, the versions of all parts it reads."""
    first, weekly = (
        {month: part.version for month, part in list_parts(spark, f"{place}/{table}").items()}
        for table in ("first_quotes", "stock/weekly")
    )
    inputs = {}
    for month in _around(set(first), range(-2, 1)):
        read = [first.get(_shifted(month, by), 0) for by in EXPIRY_MONTHS]
        read += [weekly.get(_shifted(month, by), 0) for by in WEEK_MONTHS]
        inputs[month] = " ".join(map(str, read))
    return inputs


def renew_months(spark: SparkSession, place: str) -> list[str]:
    """Compute the months whose inputs have changed since they were written, and return them."""
    inputs = _inputs(spark, place)
    done = {month: part.note for month, part in list_parts(spark, f"{place}/portfolios").items()}
    stale = {month for month, versions in inputs.items() if done.get(month) != versions}
    if not stale:
        return []
    rows = read_parts(spark, f"{place}/first_quotes", MONTH, CLEAN_QUOTE_SCHEMA, _around(stale, EXPIRY_MONTHS))
    first = pick_first(rows, ["optionid"], ["date", "V1"], [*straddles.QUOTE_INPUTS, "V1"])
    first = first.where(F.date_format("date", "yyyy-MM").isin(sorted(stale)))
    weekly = read_weekly_table(spark, f"{place}/stock", sorted(_around(stale, WEEK_MONTHS)))
    # Each stage starts from the written one before it.
    stages = {
        "legs": lambda: straddles.option_legs(first, weekly),
        "straddles": lambda: straddles.straddles(read_study_table(spark, place, "legs", stale)),
        "portfolios": lambda: portfolios.backtest(portfolios.exclude_outliers(read_study_table(spark, place, "straddles", stale))),
    }
    for name, build in stages.items():
        replace_parts(_entry_month(build()), f"{place}/{name}", "part", stale, inputs)
    return sorted(stale)


def add_delivery(spark: SparkSession, place: str, name: str, quotes: DataFrame, stock: DataFrame) -> DataFrame:
    """Add raw quotes and prices to the study at ``place``, and return the strategy over all deliveries.

    ``name`` tells the delivery apart (letters, digits, ``-``, ``_``); one handed in
    again changes nothing.  Rows may come late, or repeat earlier ones.  A
    contract keeps its month of expiry.  How the delivery revises months already
    reported is kept, see :func:`read_revisions`.
    """
    earlier = appended_batches(spark, f"{place}/revisions")
    if name not in earlier:
        append_batches(clean_quotes(quotes).withColumn("batch", F.lit(name)), f"{place}/clean_quotes", [name])
        merge_quotes(spark, f"{place}/first_quotes", read_batches(spark, f"{place}/clean_quotes", CLEAN_QUOTE_SCHEMA, [name]))
        merge_stock(spark, f"{place}/stock", stock)
        renew_months(spark, place)
        strategy = portfolios.long_short(read_study_table(spark, place, "portfolios"))
        strategy = replace_and_read(spark, strategy, f"{place}/strategy")
        last = read_revisions(spark, place).where(F.col("delivery") == len(earlier))
        last = last.select("date", F.col("profit").alias("previous_profit"))
        revised = strategy.join(last, "date", "left").withColumns({"delivery": F.lit(len(earlier) + 1), "batch": F.lit(name)})
        append_batches(revised.select(*REVISION_COLUMNS, "batch"), f"{place}/revisions", [name])
    return spark.read.parquet(current_version(spark, f"{place}/strategy"))


def read_revisions(spark: SparkSession, place: str) -> DataFrame:
    """The strategy after each delivery, with a month's profit after the delivery before."""
    return read_batches(spark, f"{place}/revisions", REVISION_SCHEMA)


def refresh_study(spark: SparkSession, base: str, out_dir: str) -> str:
    """Bring the study at ``out_dir`` up to the files in ``base``, and return the folder of its tables.

    New files of ``option_quotes`` and ``stock_prices`` are one delivery.  Without any,
    nothing is written.  If a file already used has changed or gone, the study
    starts again in a new folder, and the old one stays.
    """
    check_output(spark, base, out_dir)
    files: dict[str, tuple[str, str]] = {}
    for table in ("option_quotes", "stock_prices"):
        for file in files_below(spark, os.path.join(base, f"{table}.parquet")):
            path = file.rsplit(" ", 2)[0]
            if not os.path.basename(path).startswith(("_", ".")):
                files[hashlib.sha256(file.encode()).hexdigest()[:32]] = (table, path)
    studies = matching_paths(spark, f"{out_dir}/study-*")
    number = max((int(s.rsplit("-", 1)[1]) for s in studies), default=1)
    known = {mark.rsplit("/", 1)[1] for mark in matching_paths(spark, f"{out_dir}/study-{number}/used_files/*")}
    if known - files.keys():
        number, known = number + 1, set()
    place = f"{out_dir}/study-{number}"
    new = sorted(files.keys() - known)
    if new:
        delivered = []
        for table, schema in (("option_quotes", QUOTE_SCHEMA), ("stock_prices", STOCK_SCHEMA)):
            paths = [files[f][1] for f in new if files[f][0] == table]
            delivered.append(conform(spark.read.parquet(*paths), schema) if paths else spark.createDataFrame([], schema))
        add_delivery(spark, place, hashlib.sha256("".join(new).encode()).hexdigest()[:32], *delivered)
        for file in new:
            add_mark(spark, f"{place}/used_files", file)
    return place
