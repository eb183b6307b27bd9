"""straddlekit: equity-option volatility research on Apache Spark.

The library cleans large tables of end-of-day option quotes and daily stock
prices, compares rolling historical volatility with implied volatility, pairs
at-the-money calls and puts into monthly straddles, ranks them into long-short
portfolios and evaluates the resulting strategy with risk metrics, factor
regressions and correlation tests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst plans the whole job and the work scales with the
cluster.  Sub-packages:

* ``sources``   -- typed readers for the raw tables and writers for results
* ``functions`` -- column helpers: calendar rules, null-strict aggregates,
  Student-t p-values
* ``operators`` -- the research steps (quotes, equity, straddles, portfolios,
  market factors, performance, regressions)
* ``plans``     -- named jobs over a folder of input tables, and the
  resumable end-to-end studies
* ``streaming`` -- incremental versions of the quote and stock jobs
"""

__version__ = "0.2.0"
