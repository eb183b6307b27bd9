import datetime as dt
import os

from pyspark.sql import functions as F

from straddlekit.operators import equity, quotes
from straddlekit.plans.first_quote_table import read_first_quote_table
from straddlekit.plans.weekly_stock_table import read_weekly_table
from straddlekit.sources.tables import QUOTE_SCHEMA, STOCK_SCHEMA
from straddlekit.streaming import jobs


def quote_rows():
    rows = []
    base = dt.date(2021, 1, 4)
    for v in range(120):
        row = {f.name: None for f in QUOTE_SCHEMA.fields}
        day = base + dt.timedelta(days=v % 20)
        row.update(V1=v, secid=1, date=day, exdate=day + dt.timedelta(days=10 + v % 40), symbol=f"S{v % 9}",
                   cp_flag="C" if v % 2 else "P", strike_price=100000, best_bid=0.0 if v % 11 == 0 else 1.0,
                   best_offer=1.5, open_interest=5, optionid=v % 9, ticker="T")
        rows.append(tuple(row[f.name] for f in QUOTE_SCHEMA.fields))
    rows.append(rows[5])  # an exported row repeated
    return rows


def land(df, folder, wave):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"wave-{wave}"))


def test_quote_streams_equal_the_batch_jobs_after_a_restart(spark, tmp_out):
    df = spark.createDataFrame(quote_rows(), QUOTE_SCHEMA)
    landing = os.path.join(tmp_out, "landing")
    src = os.path.join(landing, "*")
    # Later waves carry earlier dates: late quotes must correct the first quotes.
    late = F.col("V1") % 3 == 0
    land(df.filter(~late), landing, 0)
    clean_out, fq_table = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "first")

    def run():
        jobs.start_quote_cleaning(spark, src, clean_out, os.path.join(tmp_out, "ck1")).awaitTermination()
        jobs.start_first_quotes(spark, src, fq_table, os.path.join(tmp_out, "ck2")).awaitTermination()

    run()
    land(df.filter(late), landing, 1)
    run()
    run()  # nothing new: no row written twice
    clean = jobs.read_stream_output(spark, clean_out)
    batch_clean = quotes.clean_quotes(df)
    assert clean.exceptAll(batch_clean).count() == 0 and batch_clean.exceptAll(clean).count() == 0
    first = read_first_quote_table(spark, fq_table)
    batch_first = quotes.first_quotes(batch_clean)
    assert first.exceptAll(batch_first).count() == 0 and batch_first.exceptAll(first).count() == 0


def test_weekly_stream_corrects_windows_for_late_rows(spark, tmp_out):
    base = dt.date(2020, 1, 1)
    rows = [(7, base + dt.timedelta(days=i), "TK", "Name", 10.0 + i % 5, f"{((i * 37) % 11 - 5) / 1000:.4f}") for i in range(40)]
    rows += [(8, base + dt.timedelta(days=i), None, "Other", -20.0, "C" if i == 0 else "0.001") for i in range(30)]
    df = spark.createDataFrame(rows, STOCK_SCHEMA)
    landing = os.path.join(tmp_out, "landing")
    land(df.filter(F.dayofmonth("date") % 2 == 0), landing, 0)
    table, ck = (os.path.join(tmp_out, x) for x in ("weekly", "ck"))

    def run():
        jobs.start_weekly_stock(spark, os.path.join(landing, "*"), table, ck, width=5).awaitTermination()

    run()
    land(df.filter(F.dayofmonth("date") % 2 == 1), landing, 1)
    run()
    got = read_weekly_table(spark, table)
    want = equity.weekly_first(equity.historical_volatility(equity.prepared_equity(df), width=5))
    assert want.count() > 5
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_first_quote_stream_starts_over_an_empty_table_folder(spark, tmp_out):
    source, table = (os.path.join(tmp_out, x) for x in ("landing", "table"))
    os.makedirs(table)  # what a stopped first write leaves
    df = spark.createDataFrame(quote_rows(), QUOTE_SCHEMA)
    land(df, source, 0)
    jobs.start_first_quotes(spark, os.path.join(source, "*"), table, os.path.join(tmp_out, "checkpoint")).awaitTermination()
    want = quotes.first_quotes(quotes.clean_quotes(df)).count()
    assert read_first_quote_table(spark, table).count() == want > 0


def test_an_empty_weekly_table_reads_as_no_rows(spark, tmp_out):
    assert read_weekly_table(spark, tmp_out).count() == 0
