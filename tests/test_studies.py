import os

import pytest

from straddlekit.plans import pipeline
from straddlekit.plans.studies import run_straddle_study
from straddlekit.sources.sinks import is_complete

STAGES = ["clean_quotes", "first_quotes", "equity_weekly", "legs", "straddles", "portfolios", "strategy_full", "strategy"]


def test_study_writes_every_stage_and_resumes(spark, data_root, tmp_out):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(tmp_out, "study")
    first = run_straddle_study(spark, base, out)
    assert all(is_complete(spark, os.path.join(out, s)) for s in STAGES)
    expected = pipeline.strategy(spark, base)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0

    stamps = {name: os.path.getmtime(os.path.join(out, name, "_SUCCESS")) for name in STAGES}
    # A stop while the portfolios are written leaves rows without a mark.
    for name in os.listdir(os.path.join(out, "portfolios")):
        if name.startswith("_"):
            os.remove(os.path.join(out, "portfolios", name))
    again = run_straddle_study(spark, base, out)
    changed = {name for name in STAGES if os.path.getmtime(os.path.join(out, name, "_SUCCESS")) != stamps[name]}
    assert changed == {"portfolios"}
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_study_is_rebuilt_for_other_or_changed_inputs(spark, data_root, tmp_out):
    base, out = os.path.join(tmp_out, "base"), os.path.join(tmp_out, "study")
    small = os.path.join(data_root, "sf0.001")
    quotes = spark.read.parquet(os.path.join(small, "option_quotes.parquet"))
    for name in ("option_quotes", "stock_prices"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(base, f"{name}.parquet"))
    run_straddle_study(spark, small, out)
    cleaned = lambda: spark.read.parquet(os.path.join(out, "clean_quotes")).count()
    before = cleaned()
    quotes.write.mode("append").parquet(os.path.join(base, "option_quotes.parquet"))
    run_straddle_study(spark, base, out)
    assert cleaned() == 2 * before > 0


def test_study_refuses_to_write_into_its_input(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        run_straddle_study(spark, f"file:{base}", os.path.join(base, "out"))
