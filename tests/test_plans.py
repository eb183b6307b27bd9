"""Plan checks: no Python UDFs, and no single-partition work over quotes or stocks."""

import os

from straddlekit.operators import portfolios
from straddlekit.plans import pipeline


def physical(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_pipeline_has_no_python_udf_and_no_single_partition_exchange(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df in (pipeline.first(spark, base), pipeline.weekly(spark, base), pipeline.legs(spark, base), pipeline.straddle_table(spark, base)):
        plan = physical(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_quote_filters_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = physical(pipeline.cleaned(spark, base))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(best_bid,0.0)" in pushed[0] and "GreaterThan(open_interest,0)" in pushed[0]


def test_portfolio_ranking_keeps_a_partial_top_n_before_the_month_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    straddles = pipeline.study_straddles(spark, base)
    sides = {portfolios.portfolio_members(straddles): 2, portfolios.backtest_grid(straddles): 2 * len(portfolios.RANKINGS)}
    for df, ranked_sides in sides.items():
        # Each side's ranking is limited once before its Exchange and once after it.
        assert physical(df).count("WindowGroupLimit (") == 2 * ranked_sides


def test_first_quote_pick_combines_on_the_map_side(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lines = physical(pipeline.first(spark, base)).splitlines()
    steps = [line.split(" ", 1)[1].strip() for line in lines if line.startswith("(")]
    exchange = steps.index("Exchange")
    # A partial min per contract runs before the shuffle, the final one after it.
    assert any(s.endswith("Aggregate") for s in steps[:exchange])
    assert any(s.endswith("Aggregate") for s in steps[exchange:])
    assert any("partial_min(struct(" in line for line in lines)
