"""The study over growing inputs against the one computed at once from all of them."""

import os

import pytest
from pyspark.sql import functions as F

from straddlekit.operators import portfolios, quotes, straddles
from straddlekit.operators.equity import equity_weekly_volatility
from straddlekit.plans import growing_study
from straddlekit.plans.export_jobs import quote_export_import, stock_export_import
from straddlekit.plans.growing_study import read_revisions, read_study_table, refresh_study


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    return quote_export_import(spark, small).cache(), stock_export_import(spark, small).cache()


def straddles_of(quote_rows, stock_rows):
    first = quotes.first_quotes(quotes.clean_quotes(quote_rows))
    return straddles.straddles(straddles.option_legs(first, equity_weekly_volatility(stock_rows)))


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names}


def add(inputs, base, rows):
    for name, table in zip(("option_quotes", "stock_prices"), inputs):
        table.where(rows).coalesce(2).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_new_files_change_their_own_months_only(spark, inputs, tmp_out, monkeypatch):
    base, out = f"{tmp_out}/base", f"{tmp_out}/study"
    last = F.col("date") >= "2023-10-10"
    add(inputs, base, ~last)
    place = refresh_study(spark, base, out)
    before = files(out)
    assert refresh_study(spark, base, out) == place and files(out) == before

    add(inputs, base, last)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(growing_study, "renew_months", stop)
        with pytest.raises(InterruptedError):
            refresh_study(spark, base, out)
    assert refresh_study(spark, base, out) == place
    months = lambda found: {f.split("part=")[1][:7] for f in found if f"{place.removeprefix('file:')}/straddles/part=" in f}
    changed, every = months(files(out) - before), months(before)
    assert "2023-10" in changed and min(changed) >= "2023-08" and len(every) > 30
    want = straddles_of(*inputs)
    assert want.count() > 500 and same(read_study_table(spark, place, "straddles"), want)

    strategy = portfolios.long_short(portfolios.backtest(portfolios.exclude_outliers(want)))
    revisions = read_revisions(spark, place).cache()
    assert same(revisions.where("delivery = 2").select("date", "profit", "value"), strategy.select("date", "profit", "value"))
    first = {r["date"]: r["profit"] for r in revisions.where("delivery = 1").collect()}
    assert all(r["previous_profit"] == first.get(r["date"]) for r in revisions.where("delivery = 2").collect())


def test_a_changed_file_starts_the_study_again(spark, inputs, tmp_out):
    base, out = f"{tmp_out}/base", f"{tmp_out}/study"
    few = tuple(t.where(F.col(name).isin([r[0] for r in t.select(name).distinct().orderBy(name).take(3)])) for t, name in zip(inputs, ("ticker", "TICKER")))
    add(few, base, F.lit(True))
    old = refresh_study(spark, base, out)
    kept = few[0].where("date < '2022-01-01'"), few[1]
    for name, table in zip(("option_quotes", "stock_prices"), kept):
        table.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    new = refresh_study(spark, base, out)
    assert old != new and same(read_study_table(spark, new, "straddles"), straddles_of(*kept))
    assert read_study_table(spark, old, "straddles").count() > read_study_table(spark, new, "straddles").count()


def test_output_inside_the_inputs_is_refused(spark, tmp_out):
    with pytest.raises(ValueError):
        refresh_study(spark, tmp_out, f"{tmp_out}/out")
