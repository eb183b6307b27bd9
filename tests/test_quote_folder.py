"""A growing folder of made-up quote files, some of whose lines are broken on purpose."""

import os

import pytest

from straddlekit.plans import quote_folder
from straddlekit.plans.quote_folder import append_quote_files, read_clean_quotes, read_rejected_lines
from straddlekit.sources import batches
from straddlekit.sources.exports import QUOTE_REQUIRED, import_files
from straddlekit.sources.tables import QUOTE_SCHEMA

HEADER = ",".join(QUOTE_SCHEMA.fieldNames())


def line(number, bid="1.0"):
    fields = {"V1": number, "secid": 1, "date": "2021-01-04", "exdate": "2021-01-29", "strike_price": 100000, "optionid": number}
    fields |= {"best_bid": bid, "best_offer": "1.5", "open_interest": 5, "issuer": '"Made-up, Inc."'}
    return ",".join(str(fields.get(name, "")) for name in QUOTE_SCHEMA.fieldNames())


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def numbers(df):
    return sorted((os.path.basename(r["file"]), r["file_line"]) for r in df.collect())


def test_each_file_counts_once_with_its_own_line_numbers(spark, tmp_out):
    folder, place = f"{tmp_out}/my files", f"{tmp_out}/place"
    write(f"{folder}/a.csv", [HEADER, line(1), "cut,short", line(2, bid="0"), line(3), HEADER, line(3)])
    write(f"{folder}/b.csv", [HEADER])
    append_quote_files(spark, [f"{folder}/*.csv"], place)
    write(f"{folder}/c.csv", [HEADER, line(4), ""])
    for _ in range(2):
        append_quote_files(spark, [f"{folder}/*.csv", f"{folder}/a.csv"], place)
    assert numbers(read_clean_quotes(spark, place)) == [("a.csv", 2), ("a.csv", 5), ("a.csv", 7), ("c.csv", 2)]
    assert numbers(read_rejected_lines(spark, place)) == [("a.csv", 3), ("c.csv", 3)]
    assert {r["issuer"] for r in read_clean_quotes(spark, place).collect()} == {"Made-up, Inc."}


def test_a_stopped_append_is_done_again(spark, tmp_out, monkeypatch):
    write(f"{tmp_out}/in/a.csv", [HEADER, line(1), "broken"])

    def stop(*_, **__):
        raise InterruptedError

    for stopped in ("clean_quotes", "add_mark"):
        with monkeypatch.context() as patched:
            patched.setattr(quote_folder if stopped == "clean_quotes" else batches, stopped, stop)
            with pytest.raises(InterruptedError):
                append_quote_files(spark, [f"{tmp_out}/in/a.csv"], f"{tmp_out}/place")
        assert read_clean_quotes(spark, f"{tmp_out}/place").count() == 0
    append_quote_files(spark, [f"{tmp_out}/in/a.csv"], f"{tmp_out}/place")
    assert read_clean_quotes(spark, f"{tmp_out}/place").count() == read_rejected_lines(spark, f"{tmp_out}/place").count() == 1


def test_files_read_in_splits_keep_their_line_numbers(spark, tmp_out):
    for name, rows in (("a.csv", 700), ("b.csv", 300)):
        write(f"{tmp_out}/{name}", [HEADER, *[line(n) for n in range(2, rows)]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        assert spark.read.text(f"{tmp_out}/a.csv").rdd.getNumPartitions() > 5
        rows, _ = import_files(spark, [f"{tmp_out}/a.csv", f"{tmp_out}/b.csv"], QUOTE_SCHEMA, QUOTE_REQUIRED)
        assert rows.count() == 996 and rows.where("V1 != file_line").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
