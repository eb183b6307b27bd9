"""Evaluation jobs: performance metrics, factor regressions, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.operators import performance, portfolios, regression
from straddlekit.operators.market import monthly_rf
from straddlekit.plans import pipeline
from straddlekit.plans.market_jobs import factor_panel_from, monthly_factor_panel_sql
from straddlekit.plans.straddle_jobs import BACKTEST_GRID_SQL, LONG_SHORT_STRATEGY_SQL
from straddlekit.session import cut_lineage
from straddlekit.sources import read_factor_monthly


def t_p_value_sql(t: str, df: str) -> str:
    """Two-sided Student-t p-value in DuckDB SQL, from the finite series of
    Abramowitz and Stegun 26.7.3-4 (odd and even degrees of freedom)."""
    t, df = f"({t})", f"({df})"
    th = f"atan(abs({t}) / sqrt({df}))"
    odd = (
        f"1 - (2 / pi()) * ({th} + sin({th}) * coalesce(list_sum([exp(lgamma(j + 1) + lgamma(1.5) - lgamma(j + 1.5))"
        f" * pow(cos({th}), 2 * j + 1) for j in range(0, ({df} - 1) // 2)]), 0))"
    )
    even = (
        f"1 - sin({th}) * list_sum([exp(lgamma(j + 0.5) - lgamma(0.5) - lgamma(j + 1))"
        f" * pow(cos({th}), 2 * j) for j in range(0, {df} // 2)])"
    )
    return f"(CASE WHEN {t} IS NULL OR {df} <= 0 THEN NULL WHEN {df} % 2 = 1 THEN {odd} ELSE {even} END)"


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def performance_sql(series_sql: str, keys: list[str]) -> str:
    """DuckDB statement of the four metrics per series of ``series_sql``
    (columns ``keys..., date, r, rf``), as ``keys..., metric, value`` rows."""
    k = ", ".join(keys)
    metrics = ["annualized_return", "annualized_stddev", "max_drawdown", "sharpe"]
    rows = " UNION ALL ".join(f"SELECT {k}, '{m}' AS metric, {m} AS value FROM m" for m in metrics)
    return f"""
WITH x AS (SELECT * FROM ({series_sql}) WHERE r IS NOT NULL),
w AS (SELECT *, product(1 + r) OVER (PARTITION BY {k} ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth FROM x),
d AS (SELECT *, 1 - wealth / greatest(1.0, max(wealth) OVER (PARTITION BY {k} ORDER BY date ROWS UNBOUNDED PRECEDING)) AS dd FROM w),
a AS (
  SELECT {k}, count(r) AS cnt, product(1 + r) AS p, stddev_samp(r) * sqrt(12) AS asd, max(dd) AS mdd,
         product(1 + r - rf) FILTER (WHERE rf IS NOT NULL) AS pex, count(*) FILTER (WHERE rf IS NOT NULL) AS nex
  FROM d GROUP BY {k}
),
b AS (
  SELECT {k}, CASE WHEN cnt > 0 THEN pow(p, 12.0 / cnt) - 1 END AS ar, asd, mdd,
         CASE WHEN nex > 0 THEN pow(pex, 12.0 / nex) - 1 END AS arx
  FROM a
),
m AS (
  SELECT {k}, {_nan_null('b.ar')} AS annualized_return, b.asd AS annualized_stddev, b.mdd AS max_drawdown,
         CASE WHEN b.asd IS NULL OR b.asd = 0 THEN NULL ELSE ({_nan_null('b.arx')}) / b.asd END AS sharpe
  FROM (SELECT DISTINCT {k} FROM ({series_sql})) s LEFT JOIN b USING ({k})
)
{rows}
"""


def _observations_sql(panel_sql: str, y: str) -> str:
    parts = [f"SELECT 'sp500' AS factor, date, sp500 - rf AS x, {y} AS y FROM p"]
    parts += [f"SELECT '{f}', date, {f}, {y} FROM p" for f in ("vola", "vix", "zz")]
    return f"WITH p AS ({panel_sql}) " + " UNION ALL ".join(parts)


def _fit_sums_sql(obs_sql: str) -> str:
    pair = "x IS NOT NULL AND y IS NOT NULL"
    return f"""
SELECT factor, CAST(regr_count(y, x) AS BIGINT) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
       regr_sxy(y, x) AS sxy, avg(x) FILTER (WHERE {pair}) AS mx, avg(y) FILTER (WHERE {pair}) AS my
FROM ({obs_sql}) GROUP BY factor
"""


def regressions_sql(panel_sql: str, y: str) -> str:
    """DuckDB statement of :func:`straddlekit.operators.regression.factor_regressions`."""
    obs = _observations_sql(panel_sql, y)
    return f"""
WITH o AS ({obs}),
f AS (SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM ({_fit_sums_sql(obs)})),
g AS (
  SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN my - slope * mx END AS intercept,
         CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - slope * sxy, 0) / (n - 2)) END AS sigma
  FROM f
),
h AS (
  SELECT *, sigma / sqrt(sxx) AS se_slope, sigma * sqrt(1.0 / n + mx * mx / sxx) AS se_intercept,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
  FROM g
),
i AS (
  SELECT *, slope / nullif(se_slope, 0) AS t_slope, intercept / nullif(se_intercept, 0) AS t_intercept,
         CASE WHEN n >= 3 AND sxx > 0 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END AS adj_r2
  FROM h
),
j AS (
  SELECT *, CASE WHEN n >= 3 AND sxx > 0 THEN {t_p_value_sql('t_slope', 'n - 2')} END AS p_slope,
         CASE WHEN n >= 3 AND sxx > 0 THEN {t_p_value_sql('t_intercept', 'n - 2')} END AS p_intercept
  FROM i
),
r AS (
  SELECT o.factor, o.y - (j.intercept + j.slope * o.x) AS e FROM o JOIN j ON o.factor = j.factor
  WHERE o.x IS NOT NULL AND o.y IS NOT NULL AND j.slope IS NOT NULL
),
q AS (
  SELECT factor, min(e) AS resid_min, quantile_cont(e, 0.25) AS resid_q1, quantile_cont(e, 0.5) AS resid_median,
         quantile_cont(e, 0.75) AS resid_q3, max(e) AS resid_max
  FROM r GROUP BY factor
)
SELECT j.factor, j.n, intercept, slope, se_intercept, se_slope, t_intercept, t_slope, p_intercept, p_slope,
       r2, adj_r2, sigma, t_slope * t_slope AS f, p_slope AS f_p,
       resid_min, resid_q1, resid_median, resid_q3, resid_max
FROM j LEFT JOIN q ON j.factor = q.factor
"""


def regression_table_sql(fits_sql: str) -> str:
    """DuckDB statement of :func:`straddlekit.operators.regression.regression_table`."""
    def stars(p):
        return f"CASE WHEN {p} < 0.01 THEN '***' WHEN {p} < 0.05 THEN '**' WHEN {p} < 0.1 THEN '*' ELSE '' END"

    model = "CASE factor WHEN 'sp500' THEN 1 WHEN 'vola' THEN 2 WHEN 'vix' THEN 3 WHEN 'zz' THEN 4 END"
    common = f"n, r2, adj_r2, sigma, CAST(n - 2 AS BIGINT) AS df, f, {stars('f_p')} AS f_stars"
    return f"""
WITH t AS ({fits_sql})
SELECT {model} AS model, factor, factor AS term, slope AS estimate, se_slope AS std_error, {stars('p_slope')} AS stars, {common} FROM t
UNION ALL
SELECT {model}, factor, 'constant', intercept, se_intercept, {stars('p_intercept')}, {common} FROM t
"""


def correlations_sql(panel_sql: str, y: str) -> str:
    """DuckDB statement of :func:`straddlekit.operators.regression.factor_correlations`."""
    obs = _observations_sql(panel_sql, y)
    ok = "n >= 3 AND sxx > 0 AND syy > 0"
    t = "c * sqrt((n - 2) / nullif(1 - c * c, 0))"
    return f"""
WITH s AS (SELECT *, CASE WHEN {ok} THEN sxy / sqrt(sxx * syy) END AS c FROM ({_fit_sums_sql(obs)}))
SELECT factor, n, c AS correlation,
       CASE WHEN {ok} AND abs(c) >= 1 THEN 0.0 WHEN {ok} THEN {t_p_value_sql(t, 'n - 2')} END AS p_value
FROM s
"""


MONTHLY_FACTOR_PANEL_SQL = monthly_factor_panel_sql(LONG_SHORT_STRATEGY_SQL)

STRATEGY_PANEL_SQL = f"""
SELECT p.*, s.return_tc FROM ({MONTHLY_FACTOR_PANEL_SQL}) p LEFT JOIN ({LONG_SHORT_STRATEGY_SQL}) s ON p.date = s.date
"""

STRATEGY_PERFORMANCE_SQL = performance_sql(
    f"SELECT 'return' AS series, date, return AS r, rf FROM ({STRATEGY_PANEL_SQL}) "
    f"UNION ALL SELECT 'rf', date, rf, rf FROM ({STRATEGY_PANEL_SQL})",
    ["series"],
)

STRATEGY_PERFORMANCE_AFTER_COSTS_SQL = performance_sql(
    f"SELECT 'return_tc' AS series, date, return_tc AS r, rf FROM ({STRATEGY_PANEL_SQL})", ["series"]
)

FACTOR_REGRESSIONS_SQL = regressions_sql(STRATEGY_PANEL_SQL, "return")
FACTOR_REGRESSIONS_AFTER_COSTS_SQL = regressions_sql(STRATEGY_PANEL_SQL, "return_tc")
REGRESSION_TABLE_SQL = regression_table_sql(FACTOR_REGRESSIONS_SQL)
FACTOR_CORRELATIONS_SQL = correlations_sql(STRATEGY_PANEL_SQL, "return")

GRID_PERFORMANCE_SQL = performance_sql(
    f"""
WITH g AS ({BACKTEST_GRID_SQL}),
rf AS (
  SELECT make_date(CAST(substr(trim(period), 1, 4) AS INTEGER), CAST(substr(trim(period), 5, 2) AS INTEGER), 15) AS date,
         rf / 100 AS rf
  FROM factor_monthly WHERE regexp_full_match(trim(period), '[0-9]{{4}}(0[1-9]|1[0-2])')
),
j AS (SELECT g.*, rf.rf FROM g LEFT JOIN rf ON g.date = rf.date)
SELECT n, high_by, low_by, 'return' AS series, date, return AS r, rf FROM j
UNION ALL SELECT n, high_by, low_by, 'return_tc', date, return_tc, rf FROM j
""",
    ["n", "high_by", "low_by", "series"],
)


def strategy_panel(spark: SparkSession, base: str) -> DataFrame:
    """The strategy's monthly rows, including the after-cost series, with factors.

    The strategy (one row per month) is checkpointed once, so the panel, the
    fits and the residuals reuse it instead of each recomputing the straddle
    pipeline from the raw tables.
    """
    s = cut_lineage(spark, pipeline.strategy(spark, base))
    panel = factor_panel_from(spark, base, s)
    return cut_lineage(spark, panel.join(s.select("date", "return_tc"), "date", "left"))


def _series(panel: DataFrame, names: dict[str, str]) -> DataFrame:
    """Stack ``series name -> column`` into ``series, date, r, rf`` rows."""
    entries = F.explode(
        F.array(*[F.struct(F.lit(k).alias("series"), F.col(c).cast("double").alias("r")) for k, c in names.items()])
    )
    return panel.select("date", "rf", entries.alias("__e")).select("__e.series", "date", "__e.r", "rf")


def performance_of(panel: DataFrame, names: dict[str, str]) -> DataFrame:
    """The four metrics per named series of ``panel`` as ``series, metric, value`` rows."""
    wide = performance.performance_metrics(_series(panel, names), ["series"], r="r", rf="rf", count_col=None)
    return performance.metrics_long(wide, ["series"])


def strategy_performance(spark: SparkSession, base: str) -> DataFrame:
    """Annualized return, volatility, drawdown and Sharpe of the strategy and of rf."""
    return performance_of(strategy_panel(spark, base), {"return": "return", "rf": "rf"})


def strategy_performance_after_costs(spark: SparkSession, base: str) -> DataFrame:
    """The four metrics of the strategy's after-cost return."""
    return performance_of(strategy_panel(spark, base), {"return_tc": "return_tc"})


def factor_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Strategy return regressed on each market factor alone, with inference."""
    return regression.factor_regressions(regression.factor_observations(strategy_panel(spark, base), "return"))


def factor_regressions_after_costs(spark: SparkSession, base: str) -> DataFrame:
    """The factor regressions for the after-cost return."""
    return regression.factor_regressions(regression.factor_observations(strategy_panel(spark, base), "return_tc"))


def regression_table(spark: SparkSession, base: str) -> DataFrame:
    """The four factor models side by side: estimates, errors, stars, fit."""
    return regression.regression_table(factor_regressions(spark, base))


def factor_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of strategy return with each factor and its p-value."""
    return regression.factor_correlations(regression.factor_observations(strategy_panel(spark, base), "return"))


def grid_performance(spark: SparkSession, base: str) -> DataFrame:
    """The four metrics for every backtest variant, before and after costs."""
    grid = cut_lineage(spark, portfolios.backtest_grid(pipeline.study_straddles(spark, base)))
    rf = F.broadcast(monthly_rf(read_factor_monthly(spark, base)))
    keys = ["n", "high_by", "low_by"]
    joined = grid.join(rf, "date", "left")
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("r")) for c in ("return", "return_tc")])
    )
    stacked = joined.select(*keys, "date", "rf", entries.alias("__e")).select(*keys, "__e.series", "date", "__e.r", "rf")
    wide = performance.performance_metrics(stacked, keys + ["series"], r="r", rf="rf", count_col=None)
    return performance.metrics_long(wide, keys + ["series"])
