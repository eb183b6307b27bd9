"""Text exports: typed rows, rejected lines, market formats, and the strategy built on them."""

import datetime as dt
import math
import os

import duckdb
import pytest

from straddlekit.plans import export_jobs, straddle_jobs
from straddlekit.sources import STOCK_SCHEMA
from straddlekit.sources.exports import STOCK_REQUIRED, import_lines, market_series

# Made-up lines, some of them broken on purpose.
STOCK = [
    "PERMNO,date,TICKER,COMNAM,PRC,RET",
    '1e+01,2021-01-04,AA,"Müller, ""Sons"" ",-1.5E+1,0.01',
    "10,2021-01-05,,NA,x,C",
    "10,0000-00-00,AA,B,1,0",
    "10,2021-01-06,AA,B,1",
    "10,2021-01-06,AA,B,1,0,7",
    ",2021-01-06,AA,B,1,0",
    "",
    None,
]


def test_lines_become_typed_rows_and_broken_ones_stay_apart(spark, tmp_out):
    lines = spark.createDataFrame(list(enumerate(STOCK)), "line_no long, line string")
    for _ in range(2):
        rows, rejected = import_lines(spark, lines, STOCK_SCHEMA, STOCK_REQUIRED, tmp_out)
        assert [tuple(r) for r in rows.orderBy("date").collect()] == [
            (10, dt.date(2021, 1, 4), "AA", 'Müller, "Sons" ', -15.0, "0.01"),
            (10, dt.date(2021, 1, 5), None, None, None, "C"),
        ]
        assert sorted(r["line_no"] for r in rejected.collect()) == [3, 4, 5, 6, 7, 8]


def test_an_empty_export_gives_empty_tables(spark, tmp_out):
    lines = spark.createDataFrame([], "line_no long, line string")
    assert [t.count() for t in import_lines(spark, lines, STOCK_SCHEMA, STOCK_REQUIRED, tmp_out)] == [0, 0]


def test_market_files_are_read_by_their_own_formats(spark):
    lines = [
        ("sp500.csv", "date,sp500"), ("sp500.csv", "2021-01-04, 3700.5"), ("sp500.csv", "2021-01-05,NA"),
        ("vix.csv", "DATE,OPEN,HIGH,LOW,CLOSE"), ("vix.csv", "01/04/2021,1,2,3,26.5"), ("vix.csv", "02/30/2021,1,2,3,4"),
        ("zz.csv", " 4.1.2021 ; 12.5 "), ("ff3.CSV", ""), ("ff3.CSV", "202101, -0.03,7.19,2.85, 0.5"), ("ff3.CSV", "2021,1,2,3,4"),
    ]
    found = market_series(spark.createDataFrame(lines, "file string, line string"))
    day = dt.date(2021, 1, 4)
    assert sorted(map(tuple, found.where("value is not null").collect())) == [
        ("rf", dt.date(2021, 1, 15), 0.005), ("sp500", day, 3700.5), ("vix", day, 26.5), ("zz", day, 12.5),
    ]
    assert found.count() == 5


def test_strategy_from_exports_matches_its_statement(spark, data_root, tmp_out):
    base = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for name, job in (("option_quotes", export_jobs.quote_export_import), ("stock_prices", export_jobs.stock_export_import)):
        job(spark, base).write.parquet(f"{tmp_out}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_out}/{name}/*.parquet')")
    want = con.execute(f"SELECT * FROM ({straddle_jobs.LONG_SHORT_STRATEGY_SQL}) ORDER BY date").fetchall()
    got = export_jobs.export_strategy(spark, base).orderBy("date").collect()
    assert len(got) == len(want) > 0
    numbers = lambda row: [math.nan if x is None else x for x in row[1:]]
    for g, w in zip(got, want):
        assert g["date"] == w[0] and numbers(g) == pytest.approx(numbers(w), rel=1e-9, abs=1e-9, nan_ok=True)
