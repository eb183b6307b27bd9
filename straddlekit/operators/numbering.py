"""Positions of rows in an order, without a task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.session import written


def numbered(df: DataFrame, order: list[str], within: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``position``, from 0, in ascending ``order``, and the ``size`` of its group.

    ``within`` names the columns, without nulls, whose equal values form a
    group.  Rows are sorted across tasks by ranges, and a task's rows continue
    the count of the tasks before it, so a group of any size spreads out.
    """
    ranged = df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    # The upper bits of this id number the task, the lower 33 its rows.
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_row", 33).alias("_task")
    pieces = ranged.groupBy(*within, task).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*within)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        *within,
        "_task",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(group).alias("size"),
    )
    placed = ranged.withColumn("_task", task).join(starts, [*within, "_task"])
    return placed.withColumn("position", F.col("_row") + F.col("_shift")).select(*df.columns, "position", "size")
