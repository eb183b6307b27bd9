import datetime as dt
import os

import pyarrow.parquet as pq

from straddlekit.sources import read_option_quotes, sinks
from straddlekit.sources.sinks import data_files, is_complete, read_csv, reshard, write_csv
from straddlekit.sources.tables import CLEAN_QUOTE_SCHEMA


def odd_rows():
    # Made-up issuer names exercising the CSV edge cases: commas, quotes,
    # non-ASCII letters, surrounding spaces, empty text and NULLs.
    names = ['Acme, Inc.', 'He said "hi"', "Société Générale d'Électronique  ", "  lead", "", None, "back\\slash"]
    rows = []
    for i, name in enumerate(names):
        row = {f.name: None for f in CLEAN_QUOTE_SCHEMA.fields}
        row.update(V1=i, secid=1, date=dt.date(2021, 1, 4), exdate=dt.date(2021, 1, 29), symbol=f"S {i}",
                   cp_flag="C", strike_price=1000 * i, best_bid=0.1 + i / 3.0, best_offer=1e-17 + i,
                   optionid=i, issuer=name, mid=2.0 / 3.0, spread=None if i == 2 else 0.1, diff=25)
        rows.append(tuple(row[f.name] for f in CLEAN_QUOTE_SCHEMA.fields))
    return rows


def test_csv_round_trip_is_exact(spark, tmp_out):
    df = spark.createDataFrame(odd_rows(), CLEAN_QUOTE_SCHEMA)
    path = os.path.join(tmp_out, "csv")
    write_csv(df, path)
    write_csv(df, path)  # replacing earlier output
    back = read_csv(spark, path, CLEAN_QUOTE_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    for name, _ in data_files(spark, path):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            assert fh.readline().startswith("V1,secid,date")


def test_reshard_writes_exactly_the_requested_files(spark, tmp_out):
    df = spark.range(1000).selectExpr("id AS V1", "cast(id % 7 AS string) AS t")
    path = os.path.join(tmp_out, "resharded")
    reshard(df, path, 25)
    files = data_files(spark, path)
    assert len(files) == 25 and all(size > 0 for _, size in files)
    assert is_complete(spark, path)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_clustered_files_are_skipped_by_a_filter(spark, data_root, tmp_out):
    quotes = read_option_quotes(spark, os.path.join(data_root, "sf0.001"))
    reshard(quotes, tmp_out, 25, cluster_by=["date", "ticker", "V1"])
    ranges, rows = [], []
    for name, _ in data_files(spark, tmp_out):
        footer = pq.ParquetFile(os.path.join(tmp_out, name)).metadata
        column = footer.schema.names.index("date")
        stats = [footer.row_group(g).column(column).statistics for g in range(footer.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
        rows.append(footer.num_rows)
    month = [low <= dt.date(2020, 3, 31) and high >= dt.date(2020, 3, 1) for low, high in ranges]
    assert len(ranges) == 25 and max(rows) < 2 * min(rows) and 1 <= sum(month) <= 2
    back = spark.read.schema(quotes.schema).parquet(tmp_out)
    assert back.exceptAll(quotes).count() == 0 and quotes.exceptAll(back).count() == 0


def test_a_replaced_table_keeps_one_older_version(spark, tmp_out):
    place = os.path.join(tmp_out, "numbers")
    tables = [sinks.replace_and_read(spark, spark.range(n), place) for n in (1, 2, 3)]
    assert sorted(os.listdir(place)) == ["a", "b"]
    assert spark.read.parquet(sinks.current_version(spark, place)).count() == 3
    assert tables[1].count() == 2  # handed out before the last run


def test_csv_keeps_control_characters_apart_from_empty_text(spark, tmp_out):
    df = spark.createDataFrame([(1, "\u0001"), (2, ""), (3, None)], "n int, t string")
    sinks.write_csv(df, tmp_out + "/csv")
    assert sorted(sinks.read_csv(spark, tmp_out + "/csv", df.schema).collect()) == sorted(df.collect())
