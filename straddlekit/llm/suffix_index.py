"""Removing long passages that already occurred, byte by byte, with an index of sorted suffixes.

A match of 100 bytes or more always covers the same anchor on both sides: the
spot whose next 32 bytes hash lowest within the match.  So only the suffixes
around anchors are indexed, a thirty-fifth of all.  Each batch of texts gives a
sorted array of them.  It is merge-scanned against the levels already in the
index, where the earlier of two equal entries stays and the later is a copy, and
becomes a level itself; levels of like size merge, so their number stays
logarithmic.  Entries are ordered by fingerprint instead of by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.llm.encoder import slices
from straddlekit.llm.prints import Prints
from straddlekit.llm.stages import document_number
from straddlekit.session import written

LENGTH = 100
GRAM = 32
SPREAD = LENGTH - GRAM + 1
RANGE_BYTES = 16 << 20
# A task deals out its index once it holds so many entries and copies, at most 25 MB.
MOST_HELD = 1_000_000
WINDOW_BYTES = 1 << 20

# A stretch of windows of LENGTH bytes that begin at start, start + 1, ..., start + more.
ENTRY = np.dtype([("print", "<u8"), ("anchor", "<u4"), ("doc", "<i8"), ("start", "<u4"), ("more", "<u1")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("end", "<u4")])

def _entries(prints: np.ndarray, anchor, doc: int, start: np.ndarray, more) -> np.ndarray:
    rows = np.empty(len(prints), ENTRY)
    for name, column in zip(ENTRY.names, (prints, anchor, doc, start, more)):
        rows[name] = column
    return rows


def text_entries(raw: bytes, doc: int) -> np.ndarray:
    """The anchored suffixes of a text."""
    if len(raw) < LENGTH:
        return np.empty(0, ENTRY)
    prints = Prints(raw)
    at = np.arange(len(raw) - GRAM + 1)
    grams = prints.of(at, at + GRAM)
    lowest = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width = 1
    while 2 * width <= SPREAD:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < SPREAD:
        lowest = np.minimum(lowest[: width - SPREAD], lowest[SPREAD - width :])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    last = np.concatenate((start[1:] - 1, [len(anchors) - 1]))
    return _entries(prints.of(start, last + LENGTH), grams[anchors[start]] & np.uint64(0xFFFFFFFF), doc, start, last - start)


def window_entries(raw: bytes, doc: int, spans: np.ndarray) -> np.ndarray:
    """One entry for every window within the given spans of a text."""
    counts = spans[:, 1] - spans[:, 0] - LENGTH + 1
    first = np.cumsum(counts) - counts
    start = np.repeat(spans[:, 0] - first, counts) + np.arange(counts.sum())
    start = np.unique(start[start + LENGTH <= len(raw)])
    return _entries(Prints(raw).of(start, start + LENGTH), 0, doc, start, 0)


def covered_spans(rows: np.ndarray) -> np.ndarray:
    """What the windows of some entries cover."""
    spans = np.empty(len(rows), SPAN)
    spans["doc"], spans["start"] = rows["doc"], rows["start"]
    spans["end"] = rows["start"] + rows["more"].astype(np.uint32) + LENGTH
    return spans


def united(spans: np.ndarray) -> np.ndarray:
    """The same bytes in as few spans as possible: those that overlap or touch become one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    text = np.cumsum(np.concatenate(([0], spans["doc"][1:] != spans["doc"][:-1]))).astype(np.uint64) << np.uint64(32)
    upto = np.maximum.accumulate(text | spans["end"])
    opens = np.flatnonzero(np.concatenate(([True], (text | spans["start"])[1:] > upto[:-1])))
    spans = spans[opens]
    spans["end"] = upto[np.concatenate((opens[1:], [len(upto)])) - 1] & np.uint64(0xFFFFFFFF)
    return spans


class LevelIndex:
    """Sorted arrays of distinct entries, each level at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.copies: list[np.ndarray] = []

    def _copy(self, rows: np.ndarray) -> None:
        self.copies.append(covered_spans(rows))

    def add(self, batch: np.ndarray) -> None:
        """Take in a batch of entries and note every one that is a later copy."""
        batch = batch[np.lexsort((batch["start"], batch["doc"], batch["print"]))]
        first = np.ones(len(batch), bool)
        first[1:] = batch["print"][1:] != batch["print"][:-1]
        origin = batch[np.maximum.accumulate(np.where(first, np.arange(len(batch)), 0))]
        self._copy(batch[(batch["doc"] != origin["doc"]) | (batch["start"] != origin["start"])])
        batch = batch[first]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["print"], batch["print"]), len(level) - 1)
            met = level["print"][at] == batch["print"]
            old, new = level[at[met]], batch[met]
            later = (new["doc"] > old["doc"]) | (new["doc"] == old["doc"]) & (new["start"] > old["start"])
            same = (new["doc"] == old["doc"]) & (new["start"] == old["start"])
            self._copy(np.concatenate((new[later], old[~later & ~same])))
            level[at[met]] = np.where(later, old, new)
            batch = batch[~met]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate((self.levels.pop(), self.levels.pop()))
            self.levels.append(merged[np.argsort(merged["print"], kind="stable")])

    def __len__(self) -> int:
        return sum(map(len, self.levels)) + sum(map(len, self.copies))

    def entries(self) -> np.ndarray:
        return np.concatenate(self.levels) if self.levels else np.empty(0, ENTRY)

    def spans(self) -> np.ndarray:
        return united(np.concatenate(self.copies)) if self.copies else np.empty(0, SPAN)


def _sharing_anchor(rows: np.ndarray) -> np.ndarray:
    """Entries whose anchor others have too: parts of them may be equal."""
    rows = rows[np.argsort(rows["anchor"], kind="stable")]
    equal = rows["anchor"][1:] == rows["anchor"][:-1]
    return rows[np.concatenate((equal, [False])) | np.concatenate(([False], equal))] if len(rows) else rows


PACKED = "range int, entries binary, copies binary"


def _packed(ranges: list[int], entries: list[np.ndarray], copies: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(ranges, pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in (entries, copies))]
    return pa.RecordBatch.from_arrays(columns, ["range", "entries", "copies"])


def _dealt(index: LevelIndex, ranges: int, key: str) -> Iterator[pa.RecordBatch]:
    """What an index holds, by range."""
    rows = index.entries()
    high = rows["anchor"].astype(np.uint64) if key == "anchor" else rows["print"] >> np.uint64(32)
    owner = high * np.uint64(ranges) >> np.uint64(32)
    order = np.argsort(owner, kind="stable")
    parts = np.split(rows[order], np.searchsorted(owner[order], np.arange(1, ranges)))
    spans = np.array_split(index.spans(), ranges)
    filled = [i for i in range(ranges) if len(parts[i]) or len(spans[i])]
    for i in range(0, len(filled), 16):
        some = filled[i : i + 16]
        yield _packed(some, [parts[r] for r in some], [spans[r] for r in some])


def _local_index(batches: Iterator[np.ndarray], ranges: int, key: str) -> Iterator[pa.RecordBatch]:
    """Index a task's own entries, and deal out what is left of them by range.

    A full index is dealt out and a new one begun: copies between the two are
    found when the ranges are merged.
    """
    index = LevelIndex()
    for entries in batches:
        index.add(entries)
        if len(index) >= MOST_HELD:
            yield from _dealt(index, ranges, key)
            index = LevelIndex()
    yield from _dealt(index, ranges, key)


def _merge_ranges(packed: DataFrame, ranges: int) -> DataFrame:
    """Merge the tasks' arrays of each range, and find the copies among them.

    Of the entries left, the spans of those come back whose anchor others share.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, part = LevelIndex(), []
        for batch in batches:
            for at, end in slices(batch.column("entries")):
                part, entries, copies = (column.to_pylist() for column in batch.slice(at, end - at).columns)
                index.copies.append(np.frombuffer(b"".join(copies), SPAN))
                index.add(np.frombuffer(b"".join(entries), ENTRY))
        if part:
            yield _packed(part[:1], [covered_spans(_sharing_anchor(index.entries()))], [index.spans()])

    # Each range gets a task of its own, so a worker never holds two.
    return packed.repartitionById(ranges, "range").mapInArrow(merge, PACKED)


def _by_document(packed: DataFrame, column: str) -> DataFrame:
    """``doc, column``: each document's packed spans, as structs of start and end."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0):
                spans = np.frombuffer(raw.as_py(), SPAN)
                for i in range(0, len(spans), 1 << 16):
                    part = spans[i : i + (1 << 16)]
                    columns = [pa.array(np.ascontiguousarray(part[x]).astype(np.int64)) for x in SPAN.names]
                    yield pa.RecordBatch.from_arrays(columns, list(SPAN.names))

    rows = packed.select(column).mapInArrow(unpack, "doc bigint, start bigint, end bigint")
    return rows.groupBy("doc").agg(F.collect_list(F.struct(F.col("start").cast("int"), F.col("end").cast("int"))).alias(column))


def _spans(found: pa.Scalar) -> np.ndarray:
    """Spans of one document as rows of start and end."""
    if not found.is_valid:
        return np.zeros((0, 2), np.int64)
    return np.stack([x.to_numpy(zero_copy_only=False) for x in found.values.flatten()], axis=1).astype(np.int64)


def _covered(spans: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as starts and ends of maximal runs within a text."""
    start, end = np.minimum(spans[np.argsort(spans[:, 0], kind="stable")], size).T
    upto = np.maximum.accumulate(end)
    opens = np.flatnonzero(np.concatenate(([True], start[1:] > upto[:-1])))
    start, end = start[opens], np.concatenate((upto[opens[1:] - 1], upto[-1:]))
    return start[end > start], end[end > start]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_bytes, removed`` for every document: what is left of its bytes.

    Every byte goes that lies in a string of 100 bytes which also starts earlier:
    in a document with a smaller ``doc_id``, or further up.  ``removed`` lists the
    maximal removed runs as ``start, end``.  ``doc_id`` is an integer.  A null
    text is empty.  A row without ``doc_id`` comes before all others, and rows
    that repeat one share their removed runs.  Other columns play no part.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", document_number().alias("doc"), body.alias("raw"))
    ranges = (docs.agg(F.sum(F.octet_length("raw"))).first()[0] or 0) // RANGE_BYTES + 1

    def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.concatenate([text_entries(raw.as_py(), doc.as_py()) for doc, raw in zip(*part.columns)])
            for batch in batches
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000))
        )
        yield from _local_index(arrays, ranges, "anchor")

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arrays() -> Iterator[np.ndarray]:
            for batch in batches:
                for at, end in slices(batch.column("raw"), WINDOW_BYTES):
                    rows = zip(*(batch.slice(at, end - at).column(c) for c in ("doc", "raw", "entries")))
                    yield np.concatenate([window_entries(raw.as_py(), doc.as_py(), _spans(e)) for doc, raw, e in rows])

        yield from _local_index(arrays(), ranges, "print")

    whole = written(_merge_ranges(docs.select("doc", "raw").mapInArrow(index_texts, PACKED), ranges), "suffix-copies")
    # All columns stay, so that both joins share one shuffle of the texts.
    partial = docs.join(_by_document(whole, "entries"), "doc").select("doc_id", "doc", "raw", "entries")
    windows = _merge_ranges(partial.mapInArrow(index_windows, PACKED), ranges)
    spans = _by_document(whole.select("copies").union(windows.select("copies")), "copies")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            kept, removed = [], []
            for raw, copies in zip(batch.column("raw").to_pylist(), batch.column("copies")):
                found = _spans(copies)
                runs = list(zip(*(x.tolist() for x in _covered(found, len(raw))))) if len(found) else []
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept.append(b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                removed.append([{"start": a, "end": b} for a, b in runs])
            sizes = pa.array([len(x.as_py()) for x in batch.column("raw")], pa.int64())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), sizes, pa.array(removed, span)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_bytes", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>"
    return docs.join(spans, "doc", "left").select("doc_id", "doc", "raw", "copies").mapInArrow(cut, schema)
