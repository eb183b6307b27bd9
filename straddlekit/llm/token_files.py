"""Token ids in succinct files: one wavelet matrix a shard, readable at any position.

A wavelet matrix keeps one plane of bits for each binary digit of the ids, with
running counts of ones.  That suffices to read the token at a position, to count
a token in a range and to find its occurrences without unpacking the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from straddlekit.llm.encoder import encoder

STEP = 512
BLOCK = 1 << 16


def _by_bit(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where zeros and ones go when all zeros come first, and where they stand.

    Positions are found block by block, which stays in the processor's cache.
    """
    at = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), BLOCK):
        block = bits[start : start + BLOCK]
        for bit, chosen in enumerate((~block, block)):
            found = np.flatnonzero(chosen) + start
            yield slice(at[bit], at[bit] + len(found)), found
            at[bit] += len(found)


class WaveletMatrix(NamedTuple):
    """``planes`` hold the ids' digits from the highest down; ``ones`` the ones before every 512th bit."""

    length: int
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = ids & ids.dtype.type(1 << digit) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            sums = np.bitwise_count(np.frombuffer(planes[-1].ljust(-(-len(bits) // STEP) * STEP // 8, b"\0"), np.uint64)).reshape(-1, STEP // 64).sum(axis=1)
            ones.append(np.concatenate(([0], np.cumsum(sums))).astype(np.uint32).tobytes())
            unordered, ids = ids, np.empty_like(ids)
            for to, found in _by_bit(bits):
                ids[to] = unordered[found]
        return cls(len(ids), planes, ones)

    def _ones_before(self, level: int, at: int) -> int:
        block = at // STEP
        inside = int.from_bytes(self.planes[level][block * STEP // 8 : (at + 7) // 8], "little")
        return int(np.frombuffer(self.ones[level], np.uint32)[block]) + (inside & ((1 << at % STEP) - 1)).bit_count()

    def _zeros(self, level: int) -> int:
        return self.length - int(np.frombuffer(self.ones[level], np.uint32)[-1])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[at // 8] >> at % 8 & 1
            before = self._ones_before(level, at)
            at = self._zeros(level) + before if bit else at - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            bit = value >> (len(self.planes) - 1 - level) & 1
            start, end = (self._zeros(level) + a, self._zeros(level) + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        a, b = self._range(value, start, self.length if end is None else end)
        return b - a

    def find(self, value: int, nth: int) -> int:
        """The position of an id's occurrence, the first being 0."""
        first, end = self._range(value, 0, self.length)
        at = first + nth
        if not 0 <= nth < end - first:
            raise IndexError(f"id {value} occurs {end - first} times")
        for level in reversed(range(len(self.planes))):
            zeros = self._zeros(level)
            bit, rank = (1, at - zeros) if at >= zeros else (0, at)
            low, high = 0, self.length - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > rank:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length, bitorder="little").view(bool)
            values[self.length - np.count_nonzero(bits) :] |= values.dtype.type(1 << digit)
            ordered, values = values, np.empty_like(values)
            for to, found in _by_bit(bits):
                values[found] = ordered[to]
        return values.astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_bytes: int = 16 << 20) -> None:
    """Write every text's ids, each with ``end_id`` after it, to ``path`` in the order of ``doc_id``.

    Every file holds one shard of about ``shard_bytes`` bytes of text: its
    number, its documents' ids and lengths, and the wavelet matrix.  A null
    text is empty; a null ``doc_id`` comes first; equal ones follow the hash of
    their text.  Other columns of ``docs`` play no part.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    sorted_docs = docs.repartitionByRange(size // shard_bytes + 1, *order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, end = [], [], np.array([end_id], np.uint32)
        for batch in batches:
            names.append(batch.column("doc_id"))
            parts += [np.concatenate((ids, end)).astype(np.uint16 if end_id < 1 << 16 > ids.max(initial=0) else np.uint32) for ids in encoder(tokenizer).encode(batch.column("text"))]
        if parts:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            row = [TaskContext.get().partitionId(), pa.concat_arrays(names).to_pylist(), list(map(len, parts)), *matrix]
            fields = ["shard", "doc_ids", "lengths", "length", "planes", "ones"]
            kinds = [pa.int32(), pa.list_(names[0].type), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], fields)

    schema = f"shard int, doc_ids array<{kind}>, lengths array<bigint>, length bigint, planes array<binary>, ones array<binary>"
    sorted_docs.mapInArrow(pack, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit numbers.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("shard_start"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                raw = memoryview(WaveletMatrix(shard["length"], shard["planes"], shard["ones"]).ids().astype("<u4").tobytes())
                lengths = np.array(shard["lengths"])
                ends = np.cumsum(lengths)
                sums = [crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [[shard["shard"]] * len(sums), ends - lengths, lengths, sums]
                arrays = [pa.array(shard["doc_ids"], batch.schema.field("doc_ids").type.value_type), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(unpack, f"doc_id {kind}, shard bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, "shard").select("doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
