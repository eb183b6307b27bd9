import numpy as np
from pyspark.sql import functions as F

from straddlekit.llm import suffix_index


def windows(doc, count):
    """Made-up entries, no two of them equal."""
    start = np.arange(count)
    rows = np.zeros(count, suffix_index.ENTRY)
    rows["print"] = (start + doc * count).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows["doc"], rows["start"] = doc, start
    return rows


def test_a_task_deals_out_its_index_before_it_has_read_all_texts():
    read = []
    arrays = (read.append(doc) or windows(doc, 200_000) for doc in range(12))
    dealt = suffix_index._local_index(arrays, 4, "print")
    first = next(dealt)
    assert len(read) < 12
    batches = [first, *dealt]
    found = np.concatenate([np.frombuffer(x, suffix_index.ENTRY) for b in batches for x in b.column("entries").to_pylist()])
    assert len(np.unique(found["print"])) == len(found) == 12 * 200_000


def test_each_range_is_merged_by_a_task_of_its_own(spark):
    rows = [(part, windows(part, 10).tobytes(), b"") for part in range(8)]
    merged = suffix_index._merge_ranges(spark.createDataFrame(rows, suffix_index.PACKED), 8)
    assert merged.select(F.spark_partition_id()).distinct().count() == 8


def test_united_spans_cover_the_same_bytes():
    rows = [(5, 0, 100), (-3, 50, 150), (5, 100, 200), (-3, 0, 60), (5, 201, 301), (-3, 10, 20)]
    found = suffix_index.united(np.array(rows, suffix_index.SPAN))
    assert found.tolist() == [(-3, 0, 150), (5, 0, 200), (5, 201, 301)]
