"""Finding benchmark passages in a corpus by latent semantic retrieval.

A randomised singular value decomposition of TF-IDF passages, sketched where the
documents are, gives every word a place in a latent space.  Passages near a
benchmark item there are candidates.  The more items share the space, the less it
tells short ones apart, so places with rare word pairs of an item are candidates
too.  The longest common subsequence of words and the item's closing words then
decide, which also catches reworded copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from straddlekit.llm.prints import Prints
from straddlekit.llm.stages import unused_name

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
ROWS = 160
PASSAGE = 32
BLOCK = 1 << 14
ITEMS = 20_000
SLICE_BYTES = 1 << 20
PAIR_BITS = 22
WORD_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Space(NamedTuple):
    """Words by bucket in the latent space, weighted by their rarity."""

    words: np.ndarray
    rarity: np.ndarray


class Pairs(NamedTuple):
    """Pairs of neighbouring words, sorted, with their items and how many of them a copy of the item has at least."""

    pairs: np.ndarray
    item: np.ndarray
    least: np.ndarray
    known: np.ndarray


class Items(NamedTuple):
    """Benchmark items as word numbers, the latent directions of their pieces, and their rare word pairs."""

    ids: list
    words: list
    lengths: np.ndarray
    piece_item: np.ndarray
    pieces: np.ndarray
    rare: Pairs


def word_numbers(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A number for each word of some texts, and where each text's words end, a few texts at a time.

    Case and ASCII punctuation do not count; null is empty.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
        raw = np.frombuffer("".join(texts.slice(at, end - at).to_pylist()).encode(), np.uint8)
        ends = sizes[at:end] - before
        inside = np.concatenate((WORD_BYTES[raw], [False]))
        stops = inside.copy()
        fresh = np.concatenate(([True], ~inside[:-1]))
        fresh[ends] = True
        starts = np.flatnonzero(inside & fresh)
        stops[:-1] &= ~inside[1:]
        stops[ends[ends > 0] - 1] |= inside[ends[ends > 0] - 1]
        numbers = Prints(raw).of(starts, np.flatnonzero(stops) + 1) >> np.uint64(32)
        yield numbers.astype(np.uint32), np.searchsorted(starts, ends)
        at = end


def _buckets(words: np.ndarray) -> np.ndarray:
    return ((words * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _sketch(texts: Iterator[pa.Array]) -> np.ndarray:
    """The passages' word counts, each passage added to or taken from one of the rows, and all counts last.

    The rows of such a sketch span nearly the same leading directions as the passages.
    """
    total = np.zeros((ROWS + 1) * BUCKETS, np.float32)
    for words, ends in (part for array in texts for part in word_numbers(array)):
        if not len(words):
            continue
        within = np.arange(len(words)) - np.repeat(np.concatenate(([0], ends[:-1])), np.diff(ends, prepend=0))
        starts = np.flatnonzero(within % PASSAGE == 0)
        draw = np.add.reduceat(words, starts) * np.uint32(2654435761)
        row = ((draw >> np.uint32(8)) % np.uint32(ROWS)).astype(np.int64) * BUCKETS
        lengths = np.diff(starts, append=len(words))
        buckets = _buckets(words)
        sign = np.where(draw >> np.uint32(31), np.float32(1), np.float32(-1))
        np.add.at(total, np.repeat(row, lengths) + buckets, np.repeat(sign, lengths))
        total[ROWS * BUCKETS :] += np.bincount(buckets, minlength=BUCKETS)
    return total.reshape(-1, BUCKETS)


def _corpus_sketch(docs: DataFrame) -> np.ndarray:
    """The sketch of all documents, summed over tasks row by row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _sketch(batch.column(0) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], ["part", "total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(*map(pa.Array.to_pylist, batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(total, np.float32).astype(np.float64)
        if totals:
            packed = [compress(t.tobytes(), 1) for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(packed)], ["part", "total"])

    kind = "part int, total binary"
    total = np.zeros((ROWS + 1, BUCKETS))
    for row in docs.select("text").mapInArrow(sketch, kind).repartition("part").mapInArrow(add_up, kind).collect():
        total[row["part"]] = np.frombuffer(decompress(row["total"]))
    return total


def latent_space(docs: DataFrame, benchmark_texts: list[str | None], rank: int) -> Space:
    """The leading right singular vectors of the TF-IDF passages of corpus and benchmark.

    The benchmark weighs as much as the corpus, so that the space tells its items apart.
    """
    corpus, items = _corpus_sketch(docs), _sketch(iter([pa.array(benchmark_texts, pa.string())]))
    counts = corpus[-1] + items[-1]
    rarity = np.log1p(counts.sum() / PASSAGE / np.maximum(counts, 1))
    rows = np.concatenate((corpus[:-1], items[:-1]))
    del corpus, items
    rows *= rarity
    for part in np.split(rows, 2):
        part /= max(np.linalg.norm(part), 1e-9)
    values, vectors = np.linalg.eigh(rows @ rows.T)
    leading = np.flatnonzero(values > 1e-12)[-rank:]
    right = rows.T @ (vectors[:, leading] / np.sqrt(values[leading]))
    right *= rarity[:, None]
    return Space(right.astype(np.float32), rarity)


def _by_text(texts: pa.Array) -> list[np.ndarray]:
    return [words for numbers, ends in word_numbers(texts) for words in np.split(numbers, ends[:-1])]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _word_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the next as one number, and a shorter hash of it."""
    first, second = words[:-1], words[1:]
    short = (first * np.uint32(2654435761) + second * np.uint32(2246822519)) >> np.uint32(32 - PAIR_BITS)
    return first.astype(np.uint64) << np.uint64(32) | second, short


def _rare_pairs(words: list[np.ndarray], rarity: np.ndarray, share: float) -> Pairs:
    """The pairs that suffice to notice every copy with up to ``1 - share`` of an item's words changed.

    A changed word breaks two pairs.  So of two pairs more than the changes can
    break, two are left, whichever they are; the rarest occur least elsewhere.
    """
    pairs, owner, least = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], np.ones(len(words), np.int64)
    known = np.zeros(1 << PAIR_BITS, bool)
    for item, numbers in enumerate(words):
        if len(numbers) < 2:
            continue
        broken = 2 * int((1 - share) * len(numbers) + 1e-9)
        both, short = _word_pairs(numbers)
        weight = rarity[_buckets(numbers)]
        distinct, first = np.unique(both, return_index=True)
        least[item] = 2 if len(distinct) >= broken + 2 else 1
        chosen = first[np.argsort(-(weight[:-1] + weight[1:])[first], kind="stable")[: broken + least[item]]]
        pairs.append(both[chosen])
        owner.append(np.full(len(chosen), item))
        known[short[chosen]] = True
    pairs, owner = np.concatenate(pairs), np.concatenate(owner)
    order = np.argsort(pairs, kind="stable")
    return Pairs(pairs[order], owner[order], least, known)


def _sharing_pairs(words: np.ndarray, items: Items) -> Iterator[tuple[int, int]]:
    """Items and places where a text has enough of their rare pairs close together."""
    rare = items.rare
    if len(words) < 2 or not len(rare.pairs):
        return
    both, short = _word_pairs(words)
    at = np.flatnonzero(rare.known[short])
    low, high = (np.searchsorted(rare.pairs, both[at], side) for side in ("left", "right"))
    counts = high - low
    place = np.repeat(at, counts)
    item = rare.item[np.arange(len(place)) + np.repeat(low - np.cumsum(counts) + counts, counts)]
    order = np.argsort(item, kind="stable")
    place, item = place[order], item[order]
    near = np.zeros(len(item), bool)
    lengths = items.lengths[item[:-1]]
    near[:-1] = (item[1:] == item[:-1]) & (place[1:] - place[:-1] < 2 * lengths)
    enough = near | (rare.least[item] == 1)
    yield from zip(item[enough].tolist(), place[enough].tolist())


def _prepare(ids: list, texts: list[str | None], space: Space, share: float) -> Items:
    words = _by_text(pa.array(texts, pa.string()))
    owner, pieces = [], []
    for item, numbers in enumerate(words):
        for part in np.array_split(numbers, max(1, round(len(numbers) / PASSAGE))):
            if len(part):
                owner.append(item)
                pieces.append(space.words[_buckets(part)].sum(axis=0))
    pieces = _unit(np.array(pieces, np.float32)) if pieces else np.zeros((0, space.words.shape[1]), np.float32)
    lengths = np.array([len(w) for w in words], np.int64)
    return Items(ids, [w.tolist() for w in words], lengths, np.array(owner, np.int64), pieces, _rare_pairs(words, space.rarity, share))


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each member of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        hit = free & places.get(x, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def _leaked(item: list[int], region: list[int], share: float, answer: int) -> bool:
    closing = item[-answer:]
    return common_length(item, region) >= share * len(item) and 2 * common_length(closing, region) >= len(closing)


def _search(words: np.ndarray, space: Space, items: Items, cosine: float, share: float, answer: int) -> list:
    """Ids of the items that a text's words hold."""
    found, seen = set(), set()
    half = PASSAGE // 2
    for at in range(0, len(words), BLOCK):
        part = words[at : at + BLOCK + half]
        places = np.take(space.words, _buckets(part), axis=0)
        whole = len(part) // half
        sums = np.einsum("pwk->pk", places[: whole * half].reshape(whole, half, places.shape[1]))
        if len(part) % half:
            sums = np.concatenate((sums, places[whole * half :].sum(axis=0, keepdims=True)))
        windows = sums if len(sums) == 1 else sums[:-1] + sums[1:]
        likeness = _unit(windows) @ items.pieces.T
        for window, piece in np.argwhere(likeness >= cosine).tolist():
            item = int(items.piece_item[piece])
            if item in found or (item, at, window) in seen:
                continue
            seen.add((item, at, window))
            middle, reach = at + window * half, len(items.words[item])
            region = words[max(0, middle - reach) : middle + PASSAGE + reach].tolist()
            if _leaked(items.words[item], region, share, answer):
                found.add(item)
    for item, place in _sharing_pairs(words, items):
        if item not in found:
            reach = len(items.words[item]) + half
            if _leaked(items.words[item], words[max(0, place - reach) : place + reach].tolist(), share, answer):
                found.add(item)
    return [items.ids[i] for i in sorted(found)]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rank: int = 128, cosine: float = 0.65, share: float = 0.7, answer: int = 5
) -> DataFrame:
    """All rows and columns of ``docs``, and ``leaks``: the ``item_id`` of each benchmark item in the text.

    A passage is a candidate if its latent cosine to a piece of an item reaches
    ``cosine``, or if it has enough of the item's rare word pairs.  It is a leak if ``share`` of the item's words follow each other
    there in order, and half of its last ``answer`` words too.  Texts and items
    that are null or have no words match nothing; repeated rows each get their
    result; a column ``leaks`` of ``docs`` is replaced.  The benchmark is
    searched 20,000 items at a time.
    """
    docs = docs.drop("leaks")
    extra = unused_name(docs, "found")
    kind = ArrayType(benchmark.schema["item_id"].dataType)
    rows = benchmark.select("item_id", "text").toLocalIterator()
    result = docs.withColumn("leaks", F.array().cast(kind))
    while block := list(islice(rows, ITEMS)):
        ids, texts = zip(*block)
        space = latent_space(docs, list(texts), rank)
        shared = docs.sparkSession.sparkContext.broadcast((space, _prepare(list(ids), list(texts), space, share)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            space, items = shared.value
            for batch in batches:
                leaks = [_search(words, space, items, cosine, share, answer) for words in _by_text(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(leaks, batch.schema.field("leaks").type)], [*batch.schema.names, extra]
                )

        found = result.mapInArrow(search, StructType([*result.schema.fields, StructField(extra, kind)]))
        result = found.withColumn("leaks", F.concat("leaks", extra)).drop(extra)
    return result
