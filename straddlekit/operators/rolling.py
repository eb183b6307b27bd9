"""Rolling sample standard deviation over the last ``width`` rows of a series.

A window over a whole series puts the series in one task, which is fatal when
one key (for example a missing ticker shared by many securities) holds a large
share of all rows.  :func:`rolling_stddev` cuts each series into blocks:

1. count the rows of each *chunk* (rows of a series sharing the month, or else the
   value, of the first ordering column) and sum the counts up to a starting number
   per chunk; this table has one row per series and month, even for a hot series;
2. number the rows within their chunks, and from that number tell their block;
3. copy the last ``width - 1`` rows of each block into the next one, and run the
   plain sliding frame per block.

Every value comes from its own ``width`` rows alone, so large values elsewhere
in the series cost it no digits.  :func:`rolling_stddev_frame` is the plain
window form, kept to test against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 4096


def rolling_stddev(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    width: int,
    out: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: sample stddev of the last ``width`` values of ``value``.

    The frame covers the current row and the ``width - 1`` rows before it in
    ``order`` within ``keys`` (a NULL key is one series).  ``out`` is NULL
    unless all ``width`` values in the frame are present.  ``order`` must
    order rows uniquely within a series; its first column forms the chunks.
    """
    rows = max(block_rows, width)
    first = F.trunc(order[0], "month") if df.schema[order[0]].dataType == T.DateType() else F.col(order[0])
    # Structs are never NULL and equal where their fields are, so the join and the windows share a shuffle.
    keyed = df.withColumns({"__series": F.struct(F.lit(0), *keys), "__chunk": F.struct(first.alias("first"))})
    chunk = ["__series", "__chunk"]
    before = Window.partitionBy("__series").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*chunk)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(*chunk, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(*chunk).orderBy(*order)
    # Size estimates taken from compressed files can make all rows look small enough to send to every task.
    numbered = keyed.hint("merge").join(starts, chunk).withColumn("__at", F.col("__start") + F.row_number().over(within) - 1)

    own = F.floor(F.col("__at") / rows)
    blocks = F.when(F.col("__at") % rows > rows - width, F.array(own, own + 1)).otherwise(F.array(own))
    frame = Window.partitionBy("__series", "__block").orderBy("__at").rowsBetween(1 - width, 0)
    v = F.col(value).cast("double")
    return (
        numbered.withColumn("__block", F.explode(blocks))
        .withColumn("__sd", F.when(F.count(v).over(frame) == width, F.stddev_samp(v).over(frame)))
        .where(own == F.col("__block"))
        .select(*df.columns, F.col("__sd").alias(out))
    )


def rolling_stddev_frame(
    df: DataFrame, keys: list[str], order: list[str], value: str, width: int, out: str
) -> DataFrame:
    """Reference form of :func:`rolling_stddev` with a sliding window frame."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(width - 1), 0)
    v = F.col(value)
    return df.withColumn(out, F.when(F.count(v).over(w) == width, F.stddev_samp(v).over(w)))
