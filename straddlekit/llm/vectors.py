"""Nearest vectors by cosine, through randomly rotated one-bit codes.

A vector's code is the signs of its randomly rotated coordinates.  Code and two
scalars give an estimate of its cosine to a query and a bound on the error.
Only vectors whose bound reaches the nearest ones known are compared in full.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
STRIP = 256
CONFIDENCE = 3.0


class Codes(NamedTuple):
    """Packed signs, what a vector keeps of its length in them, and the width of the error bound."""

    signs: np.ndarray
    kept: np.ndarray
    error: np.ndarray


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(0).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> Codes:
    """One-bit codes of unit vectors."""
    turned = unit @ turn
    kept = np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])
    error = CONFIDENCE * np.sqrt(np.maximum(1 - kept**2, 0) / max(1, unit.shape[1] - 1)) / kept
    return Codes(np.packbits(turned > 0, axis=1), kept, error)


def estimate(codes: Codes, turned_queries: np.ndarray) -> np.ndarray:
    """Estimated cosines of all coded vectors to rotated unit queries."""
    size = turned_queries.shape[1]
    signs = np.unpackbits(codes.signs, axis=1, count=size).astype(np.float32) * np.float32(2) - np.float32(1)
    return (signs @ turned_queries.T.astype(np.float32)) / (np.sqrt(size) * codes.kept[:, None])


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _nearest(query_ids, queries, ids, vectors, top: int) -> tuple[list, list, list]:
    """For each query its ``top`` nearest among the vectors, itself left out."""
    norms, query_norms = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    turn = rotation(vectors.shape[1])
    codes = encode(vectors / norms[:, None], turn)
    turned = queries / query_norms[:, None] @ turn
    found: tuple[list, list, list] = [], [], []
    for strip in range(0, len(queries), STRIP):
        guesses = estimate(codes, turned[strip : strip + STRIP])
        for i, guess in enumerate(guesses.T, strip):
            cosine = lambda rows: (vectors[rows] * queries[i]).sum(axis=1) / (norms[rows] * query_norms[i])
            others = ids != query_ids[i]
            first = np.argpartition(-np.where(others, guess, -np.inf), min(2 * top, len(ids) - 1))[: 2 * top]
            known = np.sort(cosine(first[others[first]]))[::-1]
            reach = known[top - 1] if len(known) >= top else -np.inf
            rows = np.flatnonzero(others & (guess + codes.error >= reach))
            rows = np.union1d(rows, first[others[first]])
            scores = cosine(rows)
            best = np.lexsort((ids[rows], -scores))[:top]
            found[0].extend([query_ids[i]] * len(best))
            found[1].extend(ids[rows[best]].tolist())
            found[2].extend(scores[best].tolist())
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest vectors by cosine, without its own id.

    Both tables hold ``vec_id`` and ``embedding``, all of one length.  Ties go to
    the smaller ``vec_id``.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor does a null ``vec_id``; repeated rows
    count once.  Of equal vectors only as many as a result can hold are searched.
    Other columns play no part.

    Queries and vectors meet block by block, so no task holds more than 65,536
    of either.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = F.col("vec_id").isNotNull() & ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (df.select("vec_id", "embedding").where(fit).distinct() for df in (vectors, queries))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= top + 1).drop("copy")

    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(tasks, -(-vectors.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))
    right = vectors.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        found: tuple[list, list, list] = [], [], []
        if own.num_rows and others.num_rows:
            sides = [x for t in (own, others) for x in (t["vec_id"].to_numpy(), _matrix(t["embedding"], t.num_rows))]
            found = _nearest(*sides, top)
        return pa.table([pa.array(x, k) for x, k in zip(found, kinds)], names)

    near = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )
