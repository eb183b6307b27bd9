"""Option-quote operators: liquidity cleaning, first quote per contract, audits.

The cleaning is row-by-row (no shuffle), so it streams through the scan in a
single stage.  Picking one row per group uses ``min`` over a struct whose first
fields are the ordering keys: Spark combines such an aggregate on the map side,
so a contract or underlying with a huge number of quotes never has to be
gathered in one task, and only one candidate per group and map partition is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straddlekit.operators.numbering import numbered
from straddlekit.sources.tables import CLEAN_QUOTE_SCHEMA, QUOTE_SCHEMA

QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]
CLEAN_QUOTE_COLUMNS = [f.name for f in CLEAN_QUOTE_SCHEMA.fields]

# Days from quote date to expiry that a liquid quote may have, both ends kept.
MATURITY_WINDOW = (0, 40)


def add_mid_spread(quotes: DataFrame) -> DataFrame:
    """``mid`` = (offer + bid) / 2 and ``spread`` = offer - bid."""
    return quotes.withColumns(
        {
            "mid": (F.col("best_offer") + F.col("best_bid")) / 2.0,
            "spread": F.col("best_offer") - F.col("best_bid"),
        }
    )


def add_days_to_expiry(quotes: DataFrame) -> DataFrame:
    """``diff`` = calendar days from the quote date to expiry."""
    return quotes.withColumn("diff", F.datediff(F.col("exdate"), F.col("date")))


def liquidity_condition(maturity: tuple[int, int] = MATURITY_WINDOW) -> Column:
    """True for a liquid quote close to expiry; NULL inputs fail."""
    lo, hi = maturity
    return (
        F.col("diff").between(lo, hi)
        & (F.col("best_bid") > 0)
        & (F.col("spread") > 0)
        & (F.col("open_interest") > 0)
        & F.col("mid").isNotNull()
        & F.col("spread").isNotNull()
    )


def clean_quotes(quotes: DataFrame, maturity: tuple[int, int] = MATURITY_WINDOW, keep: Sequence[str] = ()) -> DataFrame:
    """Liquid quotes within ``maturity`` days of expiry, with mid, spread, diff.

    Keeps rows with 0 <= diff <= 40, a positive bid, a positive spread (so no
    crossed or locked quote) and positive open interest.  Repeated input rows
    stay repeated; the 24 raw columns are untouched.  ``keep`` names further
    columns to carry along, such as the shard a row was read from.
    """
    out = add_days_to_expiry(add_mid_spread(quotes))
    return out.filter(liquidity_condition(maturity)).select(*CLEAN_QUOTE_COLUMNS, *keep)


def rejection_reason(maturity: tuple[int, int] = MATURITY_WINDOW) -> Column:
    """The first liquidity rule a quote fails, or ``'kept'``."""
    lo, hi = maturity
    diff, bid, spread, oi = F.col("diff"), F.col("best_bid"), F.col("spread"), F.col("open_interest")
    return (
        F.when(diff.isNull() | ~diff.between(lo, hi), F.lit("expiry_window"))
        .when(bid.isNull() | (bid <= 0), F.lit("no_bid"))
        .when(spread.isNull() | (spread <= 0), F.lit("no_spread"))
        .when(oi.isNull() | (oi <= 0), F.lit("no_open_interest"))
        .otherwise(F.lit("kept"))
    )


def rejection_counts(quotes: DataFrame, maturity: tuple[int, int] = MATURITY_WINDOW) -> DataFrame:
    """Rows per first failed liquidity rule: an audit of :func:`clean_quotes`."""
    tagged = add_days_to_expiry(add_mid_spread(quotes.select("date", "exdate", "best_bid", "best_offer", "open_interest")))
    return tagged.groupBy(rejection_reason(maturity).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(quotes: DataFrame) -> DataFrame:
    """Export row numbers (``V1``) that occur more than once, with their count."""
    return (
        quotes.groupBy("V1")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def pick_first(df: DataFrame, keys: list[str], order: list[Column | str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the one smallest in ``order`` (ascending, ties by the
    listed columns), returned with ``columns``.

    Implemented as ``min(struct(order..., columns...))`` grouped by ``keys``, an
    aggregate with partial (map-side) combination, so a hot key costs no more
    shuffle than a cold one.  Exact duplicate rows are interchangeable.  Only
    ``columns`` travel through the aggregate, so the scan reads nothing else.
    """
    fields, names = [], []
    for i, c in enumerate(order):
        if isinstance(c, str):
            fields.append(F.col(c).alias(c))
            names.append(c)
        else:
            fields.append(c.alias(f"__o{i}"))
    payload = [c for c in columns if c not in keys and c not in names]
    packed = F.struct(*fields, *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in columns if c not in keys]).select(*columns)


def first_quotes(clean: DataFrame, shard_col: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Each contract's earliest liquid quote: earliest date, then smallest ``V1``.

    The choice is made over the whole table, so file layout and row order
    cannot change it.  Given ``shard_col`` (see
    :func:`straddlekit.sources.files.scan_shards`) the choice is made within
    each shard instead, and a contract spanning shards keeps one row per shard.
    ``columns`` limits the output (and so the columns read) to those named.
    """
    cols = list(columns or CLEAN_QUOTE_COLUMNS)
    for c in ("optionid", "date", "V1"):
        if c not in cols:
            cols.append(c)
    if shard_col:
        return pick_first(clean, ["optionid", shard_col], ["date", "V1"], [*cols, shard_col])
    return pick_first(clean, ["optionid"], ["date", "V1"], cols)


def _strike_bounds(quotes: DataFrame) -> DataFrame:
    call, put = F.col("cp_flag") == "C", F.col("cp_flag") == "P"
    return quotes.groupBy("ticker", "month").agg(
        F.min(F.when(call, F.col("strike_price"))).alias("__min_call"),
        F.max(F.when(put, F.col("strike_price"))).alias("__max_put"),
        F.max(call.cast("int")).alias("__has_call"),
        F.max(put.cast("int")).alias("__has_put"),
    )


def extreme_strike_quotes(first: DataFrame, both_sides: bool = False) -> DataFrame:
    """Lowest-strike calls and highest-strike puts per ticker and month number.

    Years are pooled (``month`` is 1-12) and tied strikes all stay.  With
    ``both_sides`` only ticker-months holding at least one call and one put
    are kept.  The bounds come from a small grouped aggregate joined back on
    (ticker, month) with a NULL-safe ticker match; adaptive execution
    broadcasts it or splits a skewed key as the runtime sizes require.
    """
    q = first.withColumn("month", F.month("date"))
    bounds = _strike_bounds(q).withColumnRenamed("ticker", "__t").withColumnRenamed("month", "__m")
    joined = q.join(
        bounds,
        F.col("ticker").eqNullSafe(F.col("__t")) & (F.col("month") == F.col("__m")),
        "inner",
    )
    keep = ((F.col("cp_flag") == "C") & (F.col("strike_price") == F.col("__min_call"))) | (
        (F.col("cp_flag") == "P") & (F.col("strike_price") == F.col("__max_put"))
    )
    if both_sides:
        keep = keep & (F.col("__has_call") == 1) & (F.col("__has_put") == 1)
    return joined.filter(keep).select(*CLEAN_QUOTE_COLUMNS, "month")


def shard_bounds(quotes: DataFrame, shards: int) -> dict[int, int]:
    """The smallest ``V1`` of each shard when the distinct ``V1`` values are cut into equal runs.

    Shards are numbered from 1; with fewer values than shards some stay without
    one and are absent.  Only the bounds, one a shard, reach the driver.
    """
    placed = numbered(quotes.select("V1").where("V1 is not null").distinct(), ["V1"])
    shard = (F.floor(F.col("position") * shards / F.col("size")) + 1).cast("int")
    return dict(placed.groupBy(shard).agg(F.min("V1")).collect())


def with_shard(quotes: DataFrame, bounds: dict[int, int], name: str = "shard") -> DataFrame:
    """Add the number of the shard that :func:`shard_bounds` gives each ``V1``."""
    shard = F.lit(None).cast("int")
    for number, first in sorted(bounds.items()):
        shard = F.when(F.col("V1") >= first, number).otherwise(shard)
    return quotes.withColumn(name, shard)
