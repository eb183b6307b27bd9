"""A maintained weekly stock table that new daily rows are merged into.

Three tables lie below its folder:

* ``weekly`` -- the weekly stock table, by the month that a week starts in;
* ``recent`` -- for each ticker the rows of its latest week and the 249 before
  them, by ticker bucket: all that the next days need;
* ``daily`` -- every daily row, by ticker bucket, read for late rows only.

Rows of a ticker's latest week or later meet its recent rows, so a normal day
reads no older history.  A ticker with an earlier row is computed again from that
row's week on, from its own daily rows.  Only months with a changed row are
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from straddlekit.functions.calendar import week_bucket
from straddlekit.functions.nulls import null_safe_join
from straddlekit.operators import equity
from straddlekit.session import cut_lineage
from straddlekit.sources.parts import read_parts, replace_parts

BUCKETS = 64
DAILY_SCHEMA = "permno long, date date, ticker string, price double, return double"
DAILY_COLUMNS = ["permno", "date", "ticker", "price", "return"]
WEEKLY_SCHEMA = "date date, ticker string, price double, return double, hist_vola double, year int, week int"


def week_start(year: Column, week: Column) -> Column:
    """The first day of a seven-day block of the year."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (week - 1) * 7)


def _own_week(date: Column) -> Column:
    return week_start(F.year(date), week_bucket(date))


def _week_month() -> Column:
    return F.date_format(week_start(F.col("year"), F.col("week")), "yyyy-MM")


def _from_start(daily: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """Rows from each ticker's ``start`` on and the ``width - 1`` before it; other tickers go."""
    dated = null_safe_join(daily, starts.select("ticker", "start"), ["ticker"], "inner")
    latest = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("permno"))
    before = dated.where("date < start").withColumn("back", F.row_number().over(latest)).where(F.col("back") < width)
    return dated.where("date >= start").unionByName(before.drop("back")).select(*DAILY_COLUMNS)


def read_weekly_table(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The weekly stock table kept at ``path``, or its weeks that start in ``months``."""
    return read_parts(spark, f"{path}/weekly", "month", WEEKLY_SCHEMA, months).select(*equity.WEEKLY_COLUMNS)


def merge_stock(
    spark: SparkSession, path: str, batch: DataFrame, width: int = equity.VOLATILITY_WINDOW, buckets: int = BUCKETS
) -> None:
    """Merge raw stock rows into the weekly table at ``path``, creating it if need be.

    Rows may come in any order and repeatedly: the table equals
    :func:`straddlekit.operators.equity.equity_weekly_volatility` over all rows
    merged so far.  A stopped merge is repaired by merging the same rows again.
    ``width`` and ``buckets`` must not change between merges.
    """
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")
    rows = cut_lineage(spark, equity.prepared_equity(batch))
    touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
    if not touched:
        return
    rows.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(f"{path}/daily")

    recent = read_parts(spark, f"{path}/recent", "bucket", DAILY_SCHEMA, touched)
    known = recent.groupBy("ticker").agg(_own_week(F.max("date")).alias("since"))
    starts = rows.groupBy("ticker").agg(_own_week(F.min("date")).alias("start"))
    starts = cut_lineage(spark, null_safe_join(starts, known, ["ticker"], "left").withColumn("late", F.coalesce(F.col("start") < F.col("since"), F.lit(False))))
    history = null_safe_join(recent, starts.where("not late").select("ticker"), ["ticker"], "inner").unionByName(rows)
    if not starts.where("late").isEmpty():
        daily = spark.read.schema(f"{DAILY_SCHEMA}, bucket int").parquet(f"{path}/daily")
        late_buckets = [r[0] for r in starts.where("late").select(bucket).distinct().collect()]
        daily = daily.where(F.col("bucket").isin(late_buckets)).drop("bucket").distinct()
        history = history.unionByName(_from_start(daily, starts.where("late"), width))
    history = cut_lineage(spark, history.distinct())

    computed = null_safe_join(equity.historical_volatility(history, width), starts.select("ticker", "start"), ["ticker"], "inner")
    weekly = equity.weekly_first(computed.where("date >= start").drop("start"))
    _replace_weeks(spark, f"{path}/weekly", cut_lineage(spark, weekly))

    latest = history.groupBy("ticker").agg(_own_week(F.max("date")).alias("start"))
    others = null_safe_join(recent, starts.select("ticker"), ["ticker"], "left_anti")
    kept = _from_start(history, latest, width).unionByName(others)
    replace_parts(kept.withColumn("bucket", bucket.cast("string")), f"{path}/recent", "bucket", touched)


def _replace_weeks(spark: SparkSession, path: str, weekly: DataFrame) -> None:
    """Put new and changed rows in place of those of the same ticker and week."""
    weekly = weekly.withColumn("month", _week_month())
    months = [r[0] for r in weekly.select("month").distinct().collect()]
    current = read_parts(spark, path, "month", WEEKLY_SCHEMA, months).withColumn("month", _week_month())
    changed = cut_lineage(spark, weekly.subtract(current))
    months = [r[0] for r in changed.select("month").distinct().collect()]
    kept = null_safe_join(current.where(F.col("month").isin(months)), changed.select("ticker", "year", "week"), ["ticker", "year", "week"], "left_anti")
    replace_parts(kept.unionByName(changed), path, "month", months)
