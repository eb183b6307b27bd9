"""Hard negatives: rows of another label that lie almost as near to an anchor as its positives.

Rows are dealt into buckets of similar length.  A bucket keeps, for each
coordinate, its unit vectors in ascending order.  To reach a score, a vector must
enclose less than a certain angle with the anchor, which leaves it a range of
values in each coordinate.  The ranges of the anchor's largest coordinates are cut
from the sorted lists, and only vectors in all of them are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.operators.numbering import numbered
from straddlekit.session import written

BUCKET_ROWS = 1 << 15
FOCUS = 5
SLACK = 1e-9


class Bucket:
    """Vectors of similar length, with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max(initial=0)
        unit = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T
        self.order = np.argsort(unit, axis=1)
        self.values = np.take_along_axis(unit, self.order, axis=1)

    def feasible(self, anchor: np.ndarray, score: float) -> np.ndarray:
        """Rows that can have an inner product of at least ``score`` with the anchor, and some that cannot."""
        rows = len(self.ids)
        length = np.sqrt((anchor**2).sum())
        if score <= 0:
            return np.arange(rows)
        if score > length * self.longest * (1 + SLACK):
            return np.arange(0)
        spread = np.arccos(min(1.0, score / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        hits = np.zeros(rows, np.int8)
        for f, angle in zip(focus, np.arccos(np.clip(anchor[focus] / length, -1, 1))):
            low = np.cos(min(angle + spread, np.pi)) - SLACK
            high = np.cos(max(angle - spread, 0.0)) + SLACK
            start, end = np.searchsorted(self.values[f], low), np.searchsorted(self.values[f], high, "right")
            hits[self.order[f, start:end]] += 1
        return np.flatnonzero(hits == len(focus))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ anchor

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` best of the given rows."""
        return np.lexsort((self.ids[rows], -scores))[:count]

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> Iterator[tuple]:
        """The best rows of the anchor's own label, as ``id, score``."""
        own = (self.labels == label) & (self.ids != anchor_id)
        # Any rows of the label give a score that the best ones reach.
        sample = np.flatnonzero(own)[: 20 * count]
        known = np.sort(self.scores(sample, anchor))[::-1]
        rows = self.feasible(anchor, known[count - 1] if len(known) >= count else -np.inf)
        rows = rows[own[rows]]
        scores = self.scores(rows, anchor)
        for i in self.first(rows, scores, count):
            yield self.ids[rows[i]], scores[i]

    def negatives(self, label: int, anchor: np.ndarray, reached: np.ndarray, band: tuple[int, int], count: int) -> Iterator[tuple]:
        """For each positive's score the best rows of other labels inside its band, as ``place, id, score``."""
        low, high = band[0] * reached, band[1] * reached
        open_, floor = low <= high, low / 100
        guess = high / 100 * 0.9
        while open_.any():
            rows = self.feasible(anchor, np.where(open_, np.maximum(guess, floor), np.inf).min())
            rows = rows[self.labels[rows] != label]
            scores = self.scores(rows, anchor)
            for place in np.flatnonzero(open_):
                inside = np.flatnonzero((100 * scores >= low[place]) & (100 * scores <= high[place]))
                best = inside[self.first(rows[inside], scores[inside], count)]
                # Rows not looked at score less than the guess.
                if guess[place] <= floor[place] or len(best) == count and scores[best[-1]] >= guess[place]:
                    open_[place] = False
                    for i in best:
                        yield place, self.ids[rows[i]], scores[i]
            guess = floor


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _usable(embedding: str) -> Column:
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(embedding).isNotNull() & ~F.exists(embedding, odd)


def _search(anchors: DataFrame, buckets: DataFrame, find, schema: str) -> DataFrame:
    """Have ``find(bucket, anchor row, anchor vector)`` look through every bucket for every anchor."""
    every = buckets.agg(F.max("bucket")).first()[0]
    anchors = anchors.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(every or 0))))
    part = F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, -(-anchors.count() // ((every or 0) + 1) // BUCKET_ROWS))))
    parts = anchors.select(part.alias("part"), "bucket").distinct()
    anchors = anchors.withColumn("part", part)
    buckets = buckets.join(parts, "bucket")
    names = [f.split()[0] for f in schema.split(", ")]

    def look(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            bucket = Bucket(right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], right.num_rows))
            vectors = _matrix(left["vector"], left.num_rows)
            for row, vector in zip(left.drop(["vector"]).to_pylist(), vectors):
                found.extend(find(bucket, row, vector))
        kinds = [pa.float64() if f.endswith("double") else pa.int64() for f in schema.split(", ")]
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return anchors.groupBy("bucket", "part").cogroup(buckets.groupBy("bucket", "part")).applyInArrow(look, schema)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``vec_id``, ``label`` and ``embedding``.  An anchor's positives are the other rows of its label with the largest inner
    products.  Each positive gets the best rows of other labels whose score lies
    in ``band``, in percent of the positive's score, ends included.  Equal scores
    go by the smaller ``vec_id``.  Whole-numbered vectors give exact scores up to
    2**53.

    Rows with a null label, id or vector, with a null or non-finite component, or with
    a vector of another length than most anchors have, take no part; repeated rows
    count once.  A positive without a negative gives
    no row, as do positives with a score below 0.  Other columns play no part.
    """
    vectors, anchors = (
        df.where(_usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .distinct()
        for df in (vectors, anchors)
    )
    length = anchors.agg(F.mode(F.size("vector"), True)).first()[0]
    vectors, anchors = (df.where(F.size("vector") == (length or 0)) for df in (vectors, anchors))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    ordered = numbered(vectors.withColumn("square", squares), ["square", "vec_id"])
    rows = F.least(F.lit(BUCKET_ROWS), F.ceil(F.col("size") / tasks))
    buckets = written(ordered.select("vec_id", "label", "vector", F.floor(F.col("position") / rows).cast("int").alias("bucket")), "length-buckets")
    anchors = anchors.withColumnRenamed("vec_id", "anchor_id")

    def best(bucket: Bucket, row: dict, vector: np.ndarray) -> Iterator[tuple]:
        for vec_id, score in bucket.positives(row["anchor_id"], row["label"], vector, positives):
            yield row["anchor_id"], vec_id, score

    near = _search(anchors, buckets, best, "anchor_id bigint, positive_id bigint, positive_score double")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = written(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"), "positives")

    def hard(bucket: Bucket, row: dict, vector: np.ndarray) -> Iterator[tuple]:
        reached = row["near"]
        for place, vec_id, score in bucket.negatives(row["label"], vector, np.array([p["positive_score"] for p in reached]), band, negatives):
            yield row["anchor_id"], reached[place]["positive_id"], reached[place]["positive_score"], vec_id, score

    grouped = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    schema = "anchor_id bigint, positive_id bigint, positive_score double, negative_id bigint, negative_score double"
    found = _search(anchors.join(grouped, "anchor_id"), buckets, hard, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
