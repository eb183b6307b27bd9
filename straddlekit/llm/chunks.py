"""BPE encoding that reuses what documents share, and decoding.

A rolling hash cuts texts into chunks where their content says so, so copied
passages give the same chunks wherever they stand.  A task encodes each chunk
once.  Words cut in two by a chunk's end are then encoded again from both sides'
text, until the ids agree with those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from straddlekit.llm.encoder import WordEncoder, slices

WINDOW = 16
CUT_BITS = 9
KEPT_BYTES = 16 << 20
FACTOR = 0x9E3779B97F4A7C15


class Chunk(NamedTuple):
    """A chunk's first and last word, and the ids of what lies between; ``tail`` is None for a single word."""

    head: str
    ids: bytes
    tail: str | None


def cut_points(raw: bytes) -> np.ndarray:
    """Where chunks end: after about every 512th character, decided by the 16 bytes before it."""
    letters = np.frombuffer(raw, np.uint8)
    if len(letters) <= WINDOW:
        return np.array([len(raw)])
    rolled, width = letters.astype(np.uint64) + np.uint64(1), 1
    while width < WINDOW:
        rolled = rolled[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + rolled[width:]
        width *= 2
    cut = (rolled * np.uint64(FACTOR)) >> np.uint64(64 - CUT_BITS) == 0
    cut[:-1] &= (letters[WINDOW:] & 0xC0) != 0x80  # the next byte begins a character
    cut[-1] = True
    return np.flatnonzero(cut) + WINDOW


class ChunkEncoder:
    """Encodes texts chunk by chunk; chunks are kept for later texts until they hold 16 MB."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.known: dict[bytes, Chunk] = {}
        self.kept = 0

    def _learn(self, chunks: set[bytes]) -> None:
        if self.kept > KEPT_BYTES:
            self.known, self.kept = {}, 0
        new = list(chunks - self.known.keys())
        edges, middles = [], []
        for chunk in new:
            head, *rest = chunk.decode().replace("\n", " ").split(" ", 1)
            middle, _, tail = rest[0].rpartition(" ") if rest else ("", "", None)
            edges.append((head, tail))
            middles.append(middle)
        ids = self.words.encode(pa.array(middles, pa.string()))
        for chunk, (head, tail), found in zip(new, edges, ids):
            self.known[chunk] = Chunk(head, found.tobytes(), tail)
            self.kept += len(chunk) + found.nbytes

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        split = []
        for text in texts:
            raw = (text or "").encode()
            ends = cut_points(raw).tolist()
            split.append([raw[a:b] for a, b in zip([0, *ends], ends)])
        self._learn({chunk for chunks in split for chunk in chunks})
        joins, plans = [], []
        for chunks in split:
            parts, open_word = [], ""
            for chunk in map(self.known.__getitem__, chunks):
                open_word += chunk.head
                if chunk.tail is not None:
                    parts += [len(joins), chunk.ids]
                    joins.append(open_word)
                    open_word = chunk.tail
            parts.append(len(joins))
            joins.append(open_word)
            plans.append(parts)
        repaired = self.words.words(joins)
        for parts in plans:
            yield np.frombuffer(b"".join([repaired[p] if isinstance(p, int) else p for p in parts]), np.uint32)


def _prepared(path: str) -> tuple[ChunkEncoder, list[str], list[str]]:
    """A new encoder, its tokens, and their ids as text."""
    words = WordEncoder(path)
    size = words.tokenizer.get_vocab_size(with_added_tokens=True)
    return ChunkEncoder(words), [words.tokenizer.id_to_token(i) or "" for i in range(size)], list(map(str, range(size)))


def _map_texts(docs: DataFrame, path: str, columns: str, describe: Callable) -> DataFrame:
    """``doc_id`` and ``columns``, whose arrays ``describe`` makes from the ids of some texts."""
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, tokens, numerals = _prepared(path)
        for batch in batches:
            for at, end in slices(batch.column("text")):
                part = batch.slice(at, end - at)
                found = list(chunks.encode(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *describe(found, tokens, numerals)], names)
        # The encoder ends with the task: Spark keeps the worker, idle, while later stages need the memory.
        pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, {columns}")


def encode_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row.

    The digests are over the ids in decimals and over the decoded text, which
    for a tokenizer file without a decoder is its tokens joined by spaces.  A
    null text is empty.  Rows that repeat stay; other columns play no part.
    """

    def describe(found: list[np.ndarray], tokens: list[str], numerals: list[str]) -> list[pa.Array]:
        digest = lambda names, ids: sha256(" ".join([names[i] for i in ids]).encode()).hexdigest()
        rows = [(len(x), digest(numerals, ids := x.tolist()), digest(tokens, ids)) for x in found]
        return [pa.array(column) for column in zip(*rows)]

    return _map_texts(docs, path, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", describe)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row; a null text has no ids."""

    def describe(found: list[np.ndarray], tokens: list[str], numerals: list[str]) -> list[pa.Array]:
        lengths = np.array([len(x) for x in found], np.int64)
        ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return [pa.array(lengths), pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))]

    return _map_texts(docs, path, "n_tokens bigint, ids array<int>", describe)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``, special tokens included; null ids give null."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _prepared(path)[1]
        for batch in batches:
            texts = [None if ids is None else " ".join([tokens[i] for i in ids]) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(compute, f"doc_id {kind}, text string")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
