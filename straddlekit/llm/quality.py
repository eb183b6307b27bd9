"""Classifying documents by quality with learned subword embeddings.

Words, word pairs and character n-grams are hashed to rows of an embedding
table; a document is the mean of its rows, followed by a softmax.  Training is
stochastic gradient descent in numpy over a bounded sample of labelled
documents, whose features wait on disk; scoring runs wherever the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BUCKET_BITS = 17
GRAMS = (2, 3, 4)
TEXT_BLOCK = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """An embedding a hashed feature, and the softmax layer over their mean."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def gains(self) -> np.ndarray:
        """What each feature adds to the log odds of class 1, before the mean."""
        return (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)


def _blocks(raw: bytes) -> Iterator[bytes]:
    """The text in blocks that end at a space where there is one."""
    start = 0
    while start < len(raw):
        end = start + TEXT_BLOCK
        if end < len(raw):
            end = raw.rfind(b" ", start, end) + 1 or end
        yield raw[start:end]
        start = end


def features(raw: bytes) -> np.ndarray:
    """Hashed words, word pairs and character n-grams of a block of text, repeats included."""
    words = raw.split()
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    found = [word * MIX, (word[:-1] * np.uint64(3) + word[1:] + np.uint64(1)) * MIX]
    letters = np.frombuffer(raw, np.uint8).astype(np.uint64)
    gram = letters
    for size in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint64(257) + letters[size - 1 :] if len(gram) else gram
        if size in GRAMS:
            found.append((gram + np.uint64(size << 40)) * MIX)
    return (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _shares(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features and their shares, mapped from a temporary file.

    They take many times the memory of the texts.
    """
    sizes, counts = [], np.zeros(1 << BUCKET_BITS, np.int64)
    with TemporaryFile() as file:
        file.write(bytes(4))  # An empty file can't be mapped.
        for text in texts:
            rows = np.zeros(0, np.int32)
            for block in _blocks((text or "").encode()):
                found, times = np.unique(features(block), return_counts=True)
                counts[found] += times
                rows = np.union1d(rows, found) if len(rows) else found
            file.write(rows)
            file.write((counts[rows] / max(1, counts[rows].sum())).astype(np.float32))
            counts[rows] = 0
            sizes.append(len(rows))
        file.flush()
        mapped = np.asarray(np.memmap(file, np.int32, "r"))
    ends = 1 + 2 * np.cumsum(sizes)
    return [(mapped[end - 2 * n : end - n], mapped[end - n : end].view(np.float32)) for n, end in zip(sizes, ends.tolist())]


def train(texts: list[str], labels: list[int], size: int = 16, epochs: int = 5, rate: float = 0.5) -> Model:
    """Fit a model by stochastic gradient descent, one document a step."""
    rng = np.random.default_rng(0)
    embeddings = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    docs = _shares(texts)
    steps = epochs * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        pick = order[step % len(docs)]
        rows, share = docs[pick]
        mean = share @ embeddings[rows]
        odds = np.exp((z := mean @ weights + bias) - z.max())
        error = odds / odds.sum()
        error[labels[pick]] -= 1
        error *= rate * (1 - step / steps)
        back = weights @ error
        weights -= np.outer(mean, error)
        bias -= error
        embeddings[rows] -= np.outer(share * np.float32(50), back)
    return Model(embeddings, weights, bias)


def fit(docs: DataFrame, labels: DataFrame, most: int = 6000) -> Model:
    """Fit a model to ``docs`` (``doc_id, text``) by ``labels`` (``doc_id, label``).

    At most ``most`` labels are used, chosen by the hash of their ``doc_id``,
    because training is sequential.  Labels other than 0 and 1 are left out.
    Without any labelled document the model scores everything 0.5.
    """
    chosen = labels.select("doc_id", "label").where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "label").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    if not rows:
        return Model(np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((1, 2), np.float32), np.zeros(2, np.float32))
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability of class 1.

    A null or empty text has no features and gets the model's score for a mean
    of zero.  A column ``score`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.gains(), float(model.bias[1] - model.bias[0])))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, bias = shared.value
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                total = count = 0
                for block in _blocks((text.as_py() or "").encode()):
                    ids = features(block)
                    total, count = total + gains[ids].sum(), count + len(ids)
                scores[i] = total / max(1, count) + bias
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500))))], [*batch.schema.names, "score"]
            )
        # Spark keeps the worker, idle, while later stages need the memory.
        pa.default_memory_pool().release_unused()

    docs = docs.drop("score")
    return docs.mapInArrow(compute, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
