"""Single-factor least-squares regressions and correlation tests, grouped.

All statistics come from Spark's ``regr_*`` aggregates (count, centred sums of
squares and cross-products, means), so each fit is one grouped aggregation no
matter how many observations it has.  Inference uses the Student-t p-value of
:mod:`straddlekit.functions.stats`.  With ``df = n - 2``::

    slope = Sxy / Sxx                 intercept = mean_y - slope * mean_x
    SSE = max(Syy - slope * Sxy, 0)   sigma = sqrt(SSE / df)
    se_slope = sigma / sqrt(Sxx)      se_intercept = sigma * sqrt(1/n + mean_x^2 / Sxx)
    r2 = Sxy^2 / (Sxx * Syy)          adj_r2 = 1 - (1 - r2) (n - 1) / df
    F = t_slope^2                     p(F) = p(t_slope)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.functions.nulls import null_safe_join, ratio
from straddlekit.functions.stats import stars, t_two_sided_p

# The factors, in model order: excess index return, index volatility,
# volatility index level and second index return.
FACTORS = ["sp500", "vola", "vix", "zz"]

REGRESSION_COLUMNS = [
    "factor", "n", "intercept", "slope", "se_intercept", "se_slope", "t_intercept", "t_slope",
    "p_intercept", "p_slope", "r2", "adj_r2", "sigma", "f", "f_p", "resid_min", "resid_q1",
    "resid_median", "resid_q3", "resid_max",
]
TABLE_COLUMNS = [
    "model", "factor", "term", "estimate", "std_error", "stars", "n", "r2", "adj_r2", "sigma",
    "df", "f", "f_stars",
]


def factor_observations(panel: DataFrame, y: str = "return", keys: list[str] | None = None) -> DataFrame:
    """Stack the panel into ``keys, factor, date, x, y`` rows, one per factor and month.

    The index factor enters as an excess return, ``sp500 - rf``.  Rows with a
    missing ``x`` or ``y`` stay, so every factor gets a result row; the
    statistics use complete pairs only.
    """
    keys = keys or []
    xs = {f: F.col(f) for f in FACTORS}
    xs["sp500"] = F.col("sp500") - F.col("rf")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("factor"), x.cast("double").alias("x")) for f, x in xs.items()])
    )
    stacked = panel.select(*keys, "date", F.col(y).cast("double").alias("y"), pairs.alias("__p"))
    return stacked.select(*keys, "__p.factor", "date", "__p.x", "y")


def _fit_sums(obs: DataFrame, keys: list[str]) -> DataFrame:
    pair = F.col("x").isNotNull() & F.col("y").isNotNull()
    return obs.groupBy(*keys).agg(
        F.regr_count("y", "x").cast("long").alias("n"),
        F.regr_sxx("y", "x").alias("__sxx"),
        F.regr_syy("y", "x").alias("__syy"),
        F.regr_sxy("y", "x").alias("__sxy"),
        F.avg(F.when(pair, F.col("x"))).alias("__mx"),
        F.avg(F.when(pair, F.col("y"))).alias("__my"),
    )


def factor_regressions(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One least-squares fit ``y = intercept + slope * x`` per factor (and ``keys``).

    Estimates need a non-constant ``x``; inference needs ``n >= 3`` as well.
    Residual quantiles interpolate linearly.
    """
    keys = (keys or []) + ["factor"]
    s = _fit_sums(obs, keys)
    n, sxx, syy, sxy = F.col("n"), F.col("__sxx"), F.col("__syy"), F.col("__sxy")
    fit_ok = (n >= 2) & (sxx > 0)
    inf_ok = (n >= 3) & (sxx > 0)
    slope = F.when(fit_ok, ratio(sxy, sxx))
    fits = s.withColumns({"slope": slope}).withColumn(
        "intercept", F.when(fit_ok, F.col("__my") - F.col("slope") * F.col("__mx"))
    )
    dfree = (n - 2).cast("double")
    sse = F.greatest(syy - F.col("slope") * sxy, F.lit(0.0))
    fits = fits.withColumn("sigma", F.when(inf_ok, F.sqrt(ratio(sse, dfree))))
    fits = fits.withColumns(
        {
            "se_slope": F.when(inf_ok, ratio(F.col("sigma"), F.sqrt(sxx))),
            "se_intercept": F.when(
                inf_ok, F.col("sigma") * F.sqrt(ratio(F.lit(1.0), n.cast("double")) + ratio(F.col("__mx") * F.col("__mx"), sxx))
            ),
            "r2": F.when(fit_ok, ratio(sxy * sxy, sxx * syy)),
        }
    )
    fits = fits.withColumns(
        {
            "t_slope": ratio(F.col("slope"), F.col("se_slope")),
            "t_intercept": ratio(F.col("intercept"), F.col("se_intercept")),
            "adj_r2": F.when(inf_ok, 1.0 - (1.0 - F.col("r2")) * ratio((n - 1).cast("double"), dfree)),
        }
    )
    fits = fits.withColumns(
        {
            "p_slope": F.when(inf_ok, t_two_sided_p(F.col("t_slope"), n - 2)),
            "p_intercept": F.when(inf_ok, t_two_sided_p(F.col("t_intercept"), n - 2)),
            "f": F.col("t_slope") * F.col("t_slope"),
        }
    ).withColumn("f_p", F.col("p_slope"))

    resid = null_safe_join(obs, fits.select(*keys, "slope", "intercept"), keys, "inner").select(
        *keys, (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("__e")
    ).filter(F.col("__e").isNotNull())
    e = F.col("__e")
    quart = resid.groupBy(*keys).agg(
        F.min(e).alias("resid_min"),
        F.percentile(e, 0.25).alias("resid_q1"),
        F.percentile(e, 0.5).alias("resid_median"),
        F.percentile(e, 0.75).alias("resid_q3"),
        F.max(e).alias("resid_max"),
    )
    extra = [k for k in keys if k != "factor"]
    return null_safe_join(fits, quart, keys, "left").select(*extra, *REGRESSION_COLUMNS)


def plane_fits(moments: DataFrame, y: str, a: str, b: str, names: list[str]) -> DataFrame:
    """Add the coefficients of ``y = intercept + a + b`` under ``names``, from means and covariances.

    ``moments`` holds the means as ``y, a, b`` and the covariances as ``aa, bb,
    ab, ay, by``, with one-letter names.  Rows without a unique solution go.
    """
    aa, bb, ab, ay, by = (F.col(c) for c in (a + a, b + b, a + b, a + y, b + y))
    unique = aa * bb - ab * ab
    # What is smaller against the means or both variances is rounding noise.
    varied = (aa > 1e-12 * F.col(a) * F.col(a)) & (bb > 1e-12 * F.col(b) * F.col(b))
    solved = moments.where(varied & (unique > 1e-10 * aa * bb)).withColumns({names[1]: (bb * ay - ab * by) / unique, names[2]: (aa * by - ab * ay) / unique})
    return solved.withColumn(names[0], F.col(y) - F.col(names[1]) * F.col(a) - F.col(names[2]) * F.col(b))


def regression_table(fits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Two rows per model (slope term, ``constant``) with stars and fit statistics."""
    keys = keys or []
    model = F.lit(None).cast("int")
    for i, f in enumerate(FACTORS, start=1):
        model = F.when(F.col("factor") == f, F.lit(i)).otherwise(model)
    terms = F.explode(
        F.array(
            F.struct(F.col("factor").alias("term"), F.col("slope").alias("estimate"), F.col("se_slope").alias("std_error"), F.col("p_slope").alias("p")),
            F.struct(F.lit("constant").alias("term"), F.col("intercept").alias("estimate"), F.col("se_intercept").alias("std_error"), F.col("p_intercept").alias("p")),
        )
    )
    t = fits.select("*", model.alias("model"), terms.alias("__t"))
    return t.select(
        *keys, "model", "factor", F.col("__t.term").alias("term"), F.col("__t.estimate").alias("estimate"),
        F.col("__t.std_error").alias("std_error"), stars(F.col("__t.p")).alias("stars"),
        "n", "r2", "adj_r2", "sigma", (F.col("n") - 2).cast("long").alias("df"), "f", stars(F.col("f_p")).alias("f_stars"),
    )


def factor_correlations(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Pearson correlation of ``y`` with each factor and its two-sided t-test p-value."""
    keys = (keys or []) + ["factor"]
    s = _fit_sums(obs, keys)
    n, sxx, syy, sxy = F.col("n"), F.col("__sxx"), F.col("__syy"), F.col("__sxy")
    ok = (n >= 3) & (sxx > 0) & (syy > 0)
    corr = F.when(ok, ratio(sxy, F.sqrt(sxx * syy)))
    c = s.withColumn("correlation", corr)
    r = F.col("correlation")
    t = r * F.sqrt(ratio((n - 2).cast("double"), 1.0 - r * r))
    p = F.when(ok & (F.abs(r) >= 1.0), F.lit(0.0)).when(ok, t_two_sided_p(t, n - 2))
    return c.select(*keys, "n", "correlation", p.alias("p_value"))
