import datetime as dt
import os

from straddlekit.operators import equity, quotes
from straddlekit.sources.files import (
    scan_delimited_index,
    scan_monthly_factor_file,
    scan_shards,
    scan_typed_stock,
    scan_us_dated_index,
)
from straddlekit.sources.tables import QUOTE_SCHEMA

HEADER = ",".join(f.name for f in QUOTE_SCHEMA.fields)


def quote_line(v1, optionid, date, exdate):
    vals = [str(v1), "1", date, "S", exdate, "C", "100000", "1.0", "1.2", "NA", "5", "0.2",
            "", "", "", "", str(optionid), "", "TK", "", "", "", "Issuer, Inc.", "A"]
    return ",".join(f'"{v}"' if "," in v else v for v in vals)


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_shards_read_as_one_table_and_first_quote_per_shard(spark, tmp_out):
    write(os.path.join(tmp_out, "split", "option_01.csv"), [HEADER, quote_line(1, 9, "2021-01-04", "2021-01-29")])
    write(os.path.join(tmp_out, "split", "option_02.csv"), [HEADER, quote_line(2, 9, "2021-01-05", "2021-01-29")])
    df = scan_shards(spark, os.path.join(tmp_out, "split", "option_*.csv"), QUOTE_SCHEMA, shard_col="shard")
    clean = quotes.clean_quotes(df.drop("shard"))
    assert clean.count() == 2 and clean.first().issuer == "Issuer, Inc." and clean.first().volume is None
    assert quotes.first_quotes(clean).count() == 1
    per_shard = quotes.first_quotes(quotes.clean_quotes(df, keep=["shard"]), shard_col="shard")
    assert per_shard.count() == 2


def test_market_text_files(spark, tmp_out):
    zz = os.path.join(tmp_out, "zz.csv")
    write(zz, ["date;zz", " 19.12.2012 ; 104.9", "6.01.2016;120.4", "bad;1.0"])
    got = [(r.date, r.zz) for r in scan_delimited_index(spark, zz).collect()]
    assert got == [(dt.date(2012, 12, 19), 104.9), (dt.date(2016, 1, 6), 120.4), (None, 1.0)]
    vix = os.path.join(tmp_out, "vix.csv")
    write(vix, ["DATE,OPEN,HIGH,LOW,CLOSE", "01/02/1995,,1,1,18.17", "1/3/1995,1,1,1,NA"])
    assert [(r.date, r.vix) for r in scan_us_dated_index(spark, vix).collect()] == [
        (dt.date(1995, 1, 2), 18.17), (dt.date(1995, 1, 3), None)]
    ff = os.path.join(tmp_out, "ff.csv")
    write(ff, ["made-up preamble line", "", ",Mkt-RF,SMB,HML,RF", "192607,1.98,-0.77,-1.92,0.29",
               "  192608,-3.73,-0.4,3.32,0.3", "", " Annual Factors: January-December ", ",Mkt-RF,SMB,HML,RF",
               "  1927,22.53,12.04,5.71,5.28", "footer text"])
    rows = scan_monthly_factor_file(spark, ff).collect()
    assert [(r.date, r.rf) for r in rows] == [(dt.date(1926, 7, 15), 0.29), (dt.date(1926, 8, 15), 0.3)]


def test_stock_export(spark, tmp_out):
    path = os.path.join(tmp_out, "equity.csv")
    write(path, ["PERMNO,date,TICKER,COMNAM,PRC,RET", "1,2021-01-04,AB,Name,-10.5,C", "1,2021-01-05,AB,Name,11,0.01"])
    typed = equity.typed_equity(scan_typed_stock(spark, path)).collect()
    assert [(r.price, r["return"]) for r in typed] == [(-10.5, None), (11.0, 0.01)]
