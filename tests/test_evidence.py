"""Regressions across straddles and random portfolios against plain versions."""

from itertools import combinations, product

import numpy as np
import pytest

from straddlekit.operators import evidence, portfolios
from straddlekit.plans import evidence_jobs

SCHEMA = "year int, month int, ticker string, mid double, spread double, payoff double, signal_rel double"


def table(spark, sizes, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(2020 + m // 12, m % 12 + 1, f"T{i}", *rng.uniform(1, 5, 4).tolist()) for m, size in enumerate(sizes) for i in range(size)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_monthly_fits_match_least_squares(spark):
    pairs, rows = table(spark, [9, 4, 3, 30])
    same = [(2021, 1, f"S{i}", 2.0, 1.0, float(i), 0.5 + i) for i in range(8)]  # cost is constant
    missing = [(2020, 1, None, 2.0, None, 1.0, 1.0), (2020, 1, "Z", 0.0, 1.0, 1.0, 1.0)]
    found = {r["month"]: r for r in evidence.monthly_premiums(pairs.union(spark.createDataFrame(same + missing, SCHEMA))).collect()}
    want = {}
    for month in (1, 2, 4):
        mid, spread, payoff, signal = np.array([r[3:] for r in rows if r[1] == month]).T
        want[month] = np.linalg.lstsq(np.column_stack((np.ones(len(mid)), signal, spread / mid)), (payoff - mid) / mid, rcond=None)[0]
    assert found.keys() == want.keys()
    for month, fit in want.items():
        assert [found[month][t] for t in evidence.TERMS] == pytest.approx(fit.tolist(), rel=1e-7)
    averaged = {r["term"]: r for r in evidence.average_premiums(evidence.monthly_premiums(pairs)).collect()}
    for i, term in enumerate(evidence.TERMS):
        values = np.array([fit[i] for fit in want.values()])
        error = values.std(ddof=1) / np.sqrt(3)
        assert (averaged[term]["estimate"], averaged[term]["std_error"], averaged[term]["t"]) == pytest.approx((values.mean(), error, values.mean() / error))


def test_terms_are_listed_without_any_month(spark):
    found = evidence.average_premiums(evidence.monthly_premiums(table(spark, [2])[0])).collect()
    assert sorted(map(tuple, found)) == [(t, 0, None, None, None, None) for t in sorted(evidence.TERMS)]


def test_random_portfolios_match_all_possible_ones(spark):
    pairs, rows = table(spark, [7, 2])
    pairs = pairs.selectExpr("*", "signal_rel signal", "0.1D hist_vola", "0.1D imp_vola")
    strategy = portfolios.long_short(portfolios.backtest(pairs, high_by="payoff", low_by="payoff"))
    found = {r["period"]: r for r in evidence.selection_test(strategy, evidence.random_profits(pairs)).collect()}
    sides = [sum(r[5] for r in side) / sum(r[3] for r in side) - 1 for side in combinations(rows[:7], 5)]
    # The second month holds the same two straddles on both sides.
    means = np.array([(high - low) / 2 for high, low in product(sides, sides)])
    assert found.keys() == {"2020", "all"}
    for row in found.values():
        assert row["months"] == 2
        assert row["random_stddev"] == pytest.approx(means.std(), rel=0.03)
        assert row["p_value"] == pytest.approx((means > row["observed"] - 1e-9).mean(), abs=0.015)


def test_every_contract_has_one_outcome(spark, data_root):
    base = f"{data_root}/odd"
    found = evidence_jobs.contract_losses(spark, base).collect()
    quotes = spark.read.parquet(f"{base}/option_quotes.parquet")
    assert sum(r["contracts"] for r in found) == quotes.select("optionid").distinct().count()
    assert len({(r["year"], r["outcome"]) for r in found}) == len(found)
