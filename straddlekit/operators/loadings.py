"""Three-factor regressions of every stock's monthly excess return, in one aggregation.

Each fit solves the normal equations of the centred factors by elimination,
written as column expressions, so millions of stocks need no Python and only
their covariances are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.functions.calendar import month_stamp, parse_year_month
from straddlekit.functions.nulls import ratio
from straddlekit.operators.equity import typed_equity

FACTORS = ("mkt_rf", "smb", "hml")
LEAST_MONTHS = 5
# A factor whose variance the others explain up to this share has no loading of its own.
COLLINEAR = 1e-12


def monthly_returns(stock: DataFrame) -> DataFrame:
    """``permno, date, r``: compounded return per month; exact repeated rows count once.

    A month without any return has a NULL ``r``, so every stock keeps a row.
    """
    rows = typed_equity(stock).distinct()
    month = month_stamp(F.year("date"), F.month("date"))
    return rows.groupBy("permno", month.alias("date")).agg((F.product(1.0 + F.col("return")) - 1.0).alias("r"))


def factor_loadings(stock: DataFrame, factors: DataFrame) -> DataFrame:
    """``permno, n, alpha, beta_mkt, beta_smb, beta_hml, t_alpha, r2`` for every stock.

    The estimates are NULL for fewer than five complete months and for factors
    that do not vary independently.  The factor table has one row a month and is
    broadcast.
    """
    percent = factors.select(parse_year_month("period").alias("date"), *[(F.col(c) / 100.0).alias(c) for c in (*FACTORS, "rf")])
    joined = monthly_returns(stock).join(F.broadcast(percent.where("date is not null").dropDuplicates(["date"])), "date", "left")
    whole = (F.col("r") + F.col("rf") + sum(F.col(c) for c in FACTORS)).isNotNull()
    excess = F.col("r") - F.col("rf")
    sample = joined.select("permno", *[F.when(whole, x).alias(c) for c, x in (("y", excess), *((c, F.col(c)) for c in FACTORS))])
    names = [*FACTORS, "y"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    s = sample.groupBy("permno").agg(
        F.count("y").alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in names],
        *[(F.covar_pop(a, b) * F.count("y")).alias(f"s_{a}_{b}") for a, b in pairs],
    )
    # Elimination: what is left of each factor after the ones before it.
    for i, a in enumerate(FACTORS):
        left = {}
        for b in names[i:]:
            explained = sum((F.col(f"d_{c}_{a}") * F.col(f"d_{c}_{b}") / F.col(f"d_{c}_{c}") for c in FACTORS[:i]), F.lit(0.0))
            left[f"d_{a}_{b}"] = F.col(f"s_{a}_{b}") - explained
        mean = sum((F.col(f"d_{c}_{a}") * F.col(f"z_{c}") / F.col(f"d_{c}_{c}") for c in FACTORS[:i]), F.lit(0.0))
        own = left[f"d_{a}_{a}"]
        usable = (F.col("n") >= LEAST_MONTHS) & (own > COLLINEAR * F.col(f"s_{a}_{a}"))
        s = s.withColumns(left | {f"d_{a}_{a}": F.when(usable, own), f"z_{a}": F.col(f"m_{a}") - mean})
    for i, a in reversed(list(enumerate(FACTORS))):
        rest = sum((F.col(f"d_{a}_{b}") * F.col(f"b_{b}") for b in FACTORS[i + 1 :]), F.lit(0.0))
        s = s.withColumn(f"b_{a}", (F.col(f"d_{a}_y") - rest) / F.col(f"d_{a}_{a}"))
    explained = sum(F.col(f"d_{a}_y") * F.col(f"d_{a}_y") / F.col(f"d_{a}_{a}") for a in FACTORS)
    unexplained = F.greatest(F.col("s_y_y") - explained, F.when(explained.isNotNull(), F.lit(0.0)))
    alpha = F.col("m_y") - sum(F.col(f"b_{a}") * F.col(f"m_{a}") for a in FACTORS)
    spread = 1.0 / F.col("n") + sum(F.col(f"z_{a}") * F.col(f"z_{a}") / F.col(f"d_{a}_{a}") for a in FACTORS)
    s = s.withColumns({"alpha": alpha, "__sse": F.when(explained.isNotNull(), unexplained), "__spread": spread})
    return s.select(
        "permno", "n", "alpha",
        F.col("b_mkt_rf").alias("beta_mkt"), F.col("b_smb").alias("beta_smb"), F.col("b_hml").alias("beta_hml"),
        F.when(F.col("n") > 4, ratio("alpha", F.sqrt(ratio("__sse", F.col("n") - 4) * F.col("__spread")))).alias("t_alpha"),
        (1.0 - ratio("__sse", "s_y_y")).alias("r2"),
    )
