"""Risk and return metrics of monthly return series, many series per job.

``keys`` name the columns identifying a series (strategy variant, security,
...), so one grouped aggregation evaluates thousands of series at once.  With
``scale`` periods per year:

* annualized return  ``prod(1 + r) ** (scale / n) - 1``
* annualized stddev  ``stddev_samp(r) * sqrt(scale)``
* maximum drawdown   largest ``1 - wealth / peak``, wealth the running product
  of ``1 + r`` and peak its running maximum, starting at 1
* Sharpe ratio       annualized return of ``r - rf`` (rows having both) over
  the annualized stddev

Undefined values (a negative product under a fractional power, a division by
zero) are NULL.  The product is taken directly, never as a sum of logarithms,
because ``1 + r`` can be negative.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.nulls import nan_to_null, ratio

METRICS = ["annualized_return", "annualized_stddev", "max_drawdown", "sharpe"]
MONTHS_PER_YEAR = 12


def _annualize(product, n, scale):
    return nan_to_null(F.pow(product, ratio(F.lit(float(scale)), n)) - 1.0)


def performance_metrics(
    df: DataFrame,
    keys: list[str],
    r: str = "r",
    rf: str | None = "rf",
    order: str = "date",
    scale: int = MONTHS_PER_YEAR,
    count_col: str | None = "n",
    geometric: bool = True,
) -> DataFrame:
    """One row per series: ``keys``, the count ``count_col`` and the four metrics.

    Rows with a missing ``r`` are skipped; ``n`` counts those left.  A series
    whose returns are all missing still gets a row with ``n = 0``.  The Sharpe
    ratio annualizes the excess return by compounding, or, unless ``geometric``,
    as ``scale`` times its mean.
    """
    rr = F.col(r)
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    wealth = F.product(1.0 + rr).over(running)
    dd = df.withColumn("__wealth", wealth).withColumn(
        "__dd", 1.0 - F.col("__wealth") / F.greatest(F.lit(1.0), F.max("__wealth").over(running))
    )
    aggs = [
        F.count(rr).alias("__n"),
        F.product(1.0 + rr).alias("__prod"),
        F.stddev_samp(rr).alias("__sd"),
        F.max("__dd").alias("max_drawdown"),
    ]
    if rf is not None:
        has_rf = F.col(rf).isNotNull()
        aggs += [
            F.product(F.when(has_rf, 1.0 + rr - F.col(rf))).alias("__prod_ex"),
            F.count(F.when(has_rf, rr)).alias("__n_ex"),
            F.avg(F.when(has_rf, rr - F.col(rf))).alias("__mean_ex"),
        ]
    g = dd.groupBy(*keys).agg(*aggs)
    ann_sd = nan_to_null(F.col("__sd") * math.sqrt(scale))
    excess = F.lit(None).cast("double")
    if rf is not None:
        excess = _annualize(F.col("__prod_ex"), F.col("__n_ex"), scale) if geometric else F.col("__mean_ex") * scale
    counted = [F.col("__n").alias(count_col)] if count_col else []
    return g.select(
        *keys,
        *counted,
        _annualize(F.col("__prod"), F.col("__n"), scale).alias("annualized_return"),
        ann_sd.alias("annualized_stddev"),
        "max_drawdown",
        ratio(excess, ann_sd).alias("sharpe"),
    )


def metrics_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the four metric columns into ``metric, value`` rows."""
    return wide.unpivot(keys, METRICS, "metric", "value")
