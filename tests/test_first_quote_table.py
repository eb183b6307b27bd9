import datetime as dt
import os

import pytest

from straddlekit.operators import quotes
from straddlekit.plans.first_quote_table import merge_quotes, read_first_quote_table
from straddlekit.sources import parts
from straddlekit.sources.tables import QUOTE_SCHEMA


def quote(v, contract, day, expiry):
    row = {f.name: None for f in QUOTE_SCHEMA.fields}
    row.update(V1=v, optionid=contract, date=day, exdate=expiry, best_bid=1.0, best_offer=1.5, open_interest=5, ticker="T")
    return tuple(row[f.name] for f in QUOTE_SCHEMA.fields)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), QUOTE_SCHEMA)


MARCH, APRIL = dt.date(2021, 3, 19), dt.date(2021, 4, 16)
EARLY = [quote(1, 1, dt.date(2021, 3, 8), MARCH), quote(2, 2, dt.date(2021, 3, 15), APRIL)]
# A correction of contract 2, a new contract, and contract 1 quoted earlier with another expiry.
LATE = [
    quote(3, 2, dt.date(2021, 3, 12), APRIL),
    quote(4, 3, dt.date(2021, 3, 16), APRIL),
    quote(5, 1, dt.date(2021, 3, 7), APRIL),
]


def picks(df):
    return sorted((r.optionid, r.V1) for r in df.collect())


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merging_equals_the_first_quotes_of_all_rows_and_leaves_other_months_alone(spark, tmp_out):
    assert read_first_quote_table(spark, tmp_out).count() == 0
    merge_quotes(spark, tmp_out, frame(spark, *EARLY))
    march = files(os.path.join(tmp_out, "month=2021-03"))
    for _ in range(3):  # a replayed batch changes nothing
        merge_quotes(spark, tmp_out, frame(spark, *LATE))
        want = picks(quotes.first_quotes(quotes.clean_quotes(frame(spark, *EARLY, *LATE))))
        assert picks(read_first_quote_table(spark, tmp_out)) == want == [(1, 5), (2, 3), (3, 4)]
    assert march and files(os.path.join(tmp_out, "month=2021-03")) == march
    assert len(os.listdir(os.path.join(tmp_out, "month=2021-04"))) == 2


@pytest.mark.parametrize("merged_before", [False, True])
def test_a_merge_stopped_before_its_end_is_repeated(spark, tmp_out, monkeypatch, merged_before):
    if merged_before:
        merge_quotes(spark, tmp_out, frame(spark, *EARLY))
    before = picks(read_first_quote_table(spark, tmp_out))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(parts, "write_note", stop)
        with pytest.raises(InterruptedError):
            merge_quotes(spark, tmp_out, frame(spark, *LATE))
    assert picks(read_first_quote_table(spark, tmp_out)) == before
    merge_quotes(spark, tmp_out, frame(spark, *LATE))
    rows = [*EARLY, *LATE] if merged_before else LATE
    assert picks(read_first_quote_table(spark, tmp_out)) == picks(quotes.first_quotes(quotes.clean_quotes(frame(spark, *rows))))


def test_a_month_has_one_file_however_many_tasks_merge_it(spark, tmp_out):
    rows = [quote(v, v, dt.date(2021, 3, 8), (MARCH, APRIL)[v % 2]) for v in range(200)]
    merge_quotes(spark, tmp_out, frame(spark, *rows).repartition(8))
    merge_quotes(spark, tmp_out, frame(spark, *rows[:50]).repartition(8))
    for month in ("2021-03", "2021-04"):
        assert len(files(os.path.join(tmp_out, f"month={month}", "slot=0"))) == 1
