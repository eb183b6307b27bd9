"""Near-copies by SimHash: 64-bit fingerprints of word shingles, linked when few bits differ.

All pairs of distinct fingerprints are compared exactly, tile by tile.  A tile
holds fingerprints with the same number of set bits in each 16-bit quarter, and
two tiles whose counts differ by more than the radius hold no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straddlekit.llm.components import components
from straddlekit.llm.stages import document_number, row_key, unused_name
from straddlekit.session import written

SEED = 42
TILE_ROWS = 4096
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    ASCII letters are lowered and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(parts)) - 1
    starts, ends = starts[: len(parts) - last], ends[last:]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[i : i + SHINGLE_BLOCK].tolist(), ends[i : i + SHINGLE_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` for every row; the fingerprint's 64 bits as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def _quarter(i: int) -> Column:
    return F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as the given ones, at most one for each number."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        np.minimum.at(new, y, root[x])
        new = new[new]
        if (new == root).all():
            own = root != np.arange(len(nodes))
            return nodes[own], nodes[root[own]]
        root = new


def _compare(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    step = max(1, (1 << 20) // len(right))
    for i in range(0, len(left), step):
        x, y = np.nonzero(np.bitwise_count(left[i : i + step, None] ^ right) <= radius)
        found.append(_spanning(left[x + i], right[y]))
    return _spanning(*map(np.concatenate, zip(*found)))


def link_fingerprints(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row for each ``fingerprint``.  Of the links inside a
    pair of tiles only a spanning set is returned, so a large group of near
    copies gives few rows and still hangs together.
    """
    tiled = distinct.select("fingerprint", F.array(*map(_quarter, range(4))).alias("tile"))
    parts = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE_ROWS)).alias("parts"))
    tiles = (
        tiled.join(parts, "tile")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("tile", "part")
        .agg(F.collect_list("fingerprint").alias("rows"))
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    offsets = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    near = tiles.select("tile", "part", "rows", F.explode(offsets).alias("step")).select(
        F.zip_with("tile", "step", lambda t, s: t + s).alias("tile"),
        F.col("part").alias("other_part"),
        F.col("rows").alias("other_rows"),
        (F.array_max("step") == 0).alias("same"),
    )
    pairs = near.join(tiles, "tile").where("not same or other_part <= part").select("rows", "other_rows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in ("rows", "other_rows")
                )
                a, b = _compare(left, right, radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    the document itself included.  Texts without words share fingerprint 0 and
    link like any other.  A null ``doc_id`` is never the smallest unless all
    are null; rows that repeat stay.  Other columns of ``docs`` play no part.
    """
    marked = written(fingerprints(docs, words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct, radius))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Rows that repeat both ``doc_id`` and ``text`` are one document, of which one
    row stays.  Rows that share only the ``doc_id`` are documents of their own.
    A document without ``doc_id`` comes before those that have one.
    """
    name = unused_name(docs, "place")
    docs = docs.withColumn(name, F.struct(document_number().alias("number"), row_key().alias("key")))
    groups = near_copies(docs.select(F.col(name).alias("doc_id"), "text"), words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name))
    return docs.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
