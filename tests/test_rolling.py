import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from straddlekit.operators import equity
from straddlekit.operators.rolling import rolling_stddev, rolling_stddev_frame
from straddlekit.sources.tables import STOCK_SCHEMA


def series(spark, values, key="A"):
    base = dt.date(2020, 1, 1)
    rows = [(key, base + dt.timedelta(days=i), 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, d date, p long, v double")


def test_short_window_exact_values(spark):
    df = series(spark, [0.01, 0.02, 0.04, 0.08])
    out = rolling_stddev(df, ["k"], ["d", "p"], "v", 3, "sd").orderBy("d").collect()
    got = [r.sd for r in out]
    assert got[:2] == [None, None]
    assert got[2] == pytest.approx(0.015275, abs=1e-6)
    assert got[3] == pytest.approx(0.030551, abs=1e-6)


def test_a_series_is_not_sent_whole_to_every_task(spark):
    rows = spark.range(3).selectExpr("string(id) k", "date_add(date'2021-01-01', int(id)) d", "1L p", "double(id) v")
    out = rolling_stddev(rows, ["k"], ["d", "p"], "v", 2, "sd")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_alternating_returns_annualized(spark):
    df = series(spark, [0.01 if i % 2 == 0 else -0.01 for i in range(250)])
    out = rolling_stddev(df, ["k"], ["d", "p"], "v", 250, "sd").orderBy("d").collect()
    assert all(r.sd is None for r in out[:249])
    assert out[249].sd * math.sqrt(250) == pytest.approx(0.158431, abs=1e-6)


def test_matches_window_frame_with_hot_null_key_ties_and_gaps(spark):
    rnd = random.Random(7)
    base = dt.date(2019, 1, 1)
    rows = []
    for key, n in (("A", 40), ("B", 3), (None, 400)):
        for i in range(n):
            day = base + dt.timedelta(days=i // 3 if key is None else i)
            # Several securities share the missing key on one day; returns may be missing.
            v = None if rnd.random() < 0.05 else rnd.gauss(0.0005, 0.02)
            rows.append((key, day, i % 3 if key is None else 1, v))
    df = spark.createDataFrame(rows, "k string, d date, p long, v double").repartition(5)
    fast = rolling_stddev(df, ["k"], ["d", "p"], "v", 10, "sd")
    slow = rolling_stddev_frame(df, ["k"], ["d", "p"], "v", 10, "sd2")
    j = fast.join(slow, [fast.k.eqNullSafe(slow.k), fast.d == slow.d, fast.p == slow.p]).select("sd", "sd2").collect()
    assert len(j) == len(rows)
    for r in j:
        assert (r.sd is None) == (r.sd2 is None)
        if r.sd is not None:
            assert r.sd == pytest.approx(r.sd2, rel=1e-9, abs=1e-12)


def test_keyless_series(spark):
    df = series(spark, [0.01, 0.02, 0.04, 0.08]).drop("k")
    out = rolling_stddev(df, [], ["d"], "v", 3, "sd").orderBy("d")
    assert [r.sd is None for r in out.collect()] == [True, True, False, False]
    assert out.filter(F.col("sd").isNotNull()).count() == 2


def test_constant_series_is_exactly_zero(spark):
    rows = rolling_stddev(series(spark, [0.0001] * 60), ["k"], ["d", "p"], "v", 5, "sd", block_rows=8).collect()
    assert sorted(str(r.sd) for r in rows) == ["0.0"] * 56 + ["None"] * 4


@pytest.mark.parametrize("block_rows", [1, 6, 7, 1000])
def test_a_large_early_return_leaves_later_values_exact(spark, block_rows):
    df = series(spark, [20.0] + [((i * 37) % 11 - 5) / 1e4 for i in range(80)])
    out = rolling_stddev(df, ["k"], ["d", "p"], "v", 6, "sd", block_rows=block_rows)
    both = rolling_stddev_frame(out, ["k"], ["d", "p"], "v", 6, "want").collect()
    assert len(both) == 81
    assert all(r.sd == pytest.approx(r.want, abs=1e-12) if r.want is not None else r.sd is None for r in both)


def test_a_hot_series_is_spread_over_tasks(spark):
    out = rolling_stddev(series(spark, [0.1] * 400, key=None), ["k"], ["d", "p"], "v", 3, "sd", block_rows=20)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(__series#\d+, __chunk#", plan) and re.search(r"hashpartitioning\(__series#\d+, __block#", plan)


def test_rows_are_shuffled_twice(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = rolling_stddev(series(spark, [0.1] * 400, key=None), ["k"], ["d", "p"], "v", 3, "sd")
        plan = out._jdf.queryExecution().executedPlan()
        rows = [e for e in re.findall(r"Exchange hashpartitioning.*\n.*", plan.toString()) if re.search(r"\bv#", e)]
        assert "SortMergeJoin" in plan.toString() and len(rows) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_without_a_ticker_can_be_left_out(spark):
    rows = [(1, dt.date(2021, 1, 4), t, "Name", 10.0, "0.01") for t in ("A", None)]
    stock = spark.createDataFrame(rows, STOCK_SCHEMA)
    assert equity.prepared_equity(stock).count() == 2
    assert [r.ticker for r in equity.prepared_equity(stock, missing_tickers=False).collect()] == ["A"]
