"""The maintained weekly table against the one computed from all rows."""

import datetime as dt
import os
import random

import pytest

from straddlekit.operators import equity
from straddlekit.plans import weekly_stock_table
from straddlekit.plans.weekly_stock_table import merge_stock, read_weekly_table
from straddlekit.sources.tables import STOCK_SCHEMA

START, WIDTH = dt.date(2020, 1, 1), 12


def row(permno, day, ticker):
    value = (day * 37 + permno * 11) % 19 - 9
    return (permno, START + dt.timedelta(days=day), ticker, "Made-up Inc", 20.0 + value, f"{value / 1000:.4f}")


ROWS = [row(permno, day, ticker) for permno, ticker in ((1, "AA"), (2, "BB"), (3, None), (4, None)) for day in range(0, 120, 1 + permno % 2)]


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def merge(spark, path, rows):
    merge_stock(spark, path, spark.createDataFrame(rows, STOCK_SCHEMA), WIDTH, buckets=3)


def check(spark, path, rows):
    want = equity.equity_weekly_volatility(spark.createDataFrame(rows, STOCK_SCHEMA), WIDTH)
    got = read_weekly_table(spark, path)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_normal_day_reads_no_history_and_leaves_old_months_alone(spark, tmp_out):
    cut = START + dt.timedelta(days=100)
    early, later = [r for r in ROWS if r[1] < cut], [r for r in ROWS if r[1] >= cut]
    merge(spark, tmp_out, early)
    january = files(f"{tmp_out}/weekly/month=2020-01")
    for folder in {os.path.dirname(f) for f in files(f"{tmp_out}/daily")}:
        with open(f"{folder}/unreadable.parquet", "w") as broken:
            broken.write("Whoever reads this fails.")
    merge(spark, tmp_out, [*later, *later[:3]])
    check(spark, tmp_out, ROWS)
    assert january and files(f"{tmp_out}/weekly/month=2020-01") == january


def test_late_rows_change_their_own_ticker_only(spark, tmp_out):
    late = [r for r in ROWS if r[2] == "BB" and START + dt.timedelta(days=70) <= r[1] < START + dt.timedelta(days=75)]
    merge(spark, tmp_out, [r for r in ROWS if r not in late])
    months = {m: files(f"{tmp_out}/weekly/month=2020-0{m}") for m in range(1, 5)}
    for _ in range(2):  # the same rows again change nothing
        merge(spark, tmp_out, late)
        check(spark, tmp_out, ROWS)
    assert {m for m in months if files(f"{tmp_out}/weekly/month=2020-0{m}") != months[m]} == {3}


def test_rows_in_any_order_and_a_stopped_merge_give_the_same_table(spark, tmp_out, monkeypatch):
    rows = random.Random(4).sample(ROWS, len(ROWS))
    merge(spark, tmp_out, rows[:150])

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(weekly_stock_table, "_replace_weeks", stop)
        with pytest.raises(InterruptedError):
            merge(spark, tmp_out, rows[150:])
    check(spark, tmp_out, rows[:150])
    merge(spark, tmp_out, rows[150:])
    check(spark, tmp_out, ROWS)
