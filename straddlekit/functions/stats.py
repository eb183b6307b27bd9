"""Student-t p-values and significance stars as Spark column expressions.

Spark SQL has no t distribution, but it ships Apache Commons Math.  The
two-sided p-value of ``t`` with ``df`` degrees of freedom is the regularized
incomplete beta function ``I(df / (df + t^2); df/2, 1/2)``, evaluated on the
executors through ``try_reflect`` -- no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t; NULL when ``t`` or ``df`` is missing or df <= 0."""
    df = df.cast("double")
    t = t.cast("double")
    x = F.try_divide(df, df + t * t)
    p = F.call_function(
        "try_reflect", F.lit(_BETA), F.lit("regularizedBeta"), x, df / 2.0, F.lit(0.5)
    ).cast("double")
    return F.when(t.isNotNull() & (df > 0), p)


def stars(p: Column) -> Column:
    """Significance stars at the 1%, 5% and 10% levels; empty text otherwise."""
    return (
        F.when(p < 0.01, F.lit("***"))
        .when(p < 0.05, F.lit("**"))
        .when(p < 0.1, F.lit("*"))
        .otherwise(F.lit(""))
    )
