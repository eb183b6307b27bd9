"""Document fingerprints from what follows common words.

Common words stand all over running text, and hardly in menus, tables or other
boilerplate.  Each of them, with the chain of content words that follows it, is a
signature.  The set of signatures is a document's fingerprint, and two
fingerprints are as alike as the share of signatures they have in common.

Sets of very different size cannot be alike, so near copies are searched among
sets of similar size only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.llm.components import components
from straddlekit.llm.stages import document_number
from straddlekit.session import written

# The most common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "the of and to in a is that it for as was be with by this are at from on or an not "
    "der die und das den des dem ein von zu mit im ist auf nicht sich als "
    "le la les de du et un une que qui est en dans pour par au "
    "el los las del y se por con para no es una lo su".split()
)
CHAIN = 3
WORD = re.compile(r"\w+")
TILE_ROWS = 512


def signature_set(text: str, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> list[int]:
    """Hashes of each common word with the ``chain`` content words after it, in ascending order.

    A text without such a chain has its runs of ``chain`` words for signatures, a
    shorter one all of its words, and a text without words is its own signature.
    An empty text has none.
    """
    words = WORD.findall(text.lower())
    content: list[str] = []
    spots = []
    for word in words:
        if word in anchors:
            spots.append((word, len(content)))
        else:
            content.append(word)
    chains = {" ".join((word, *content[at : at + chain])) for word, at in spots if at + chain <= len(content)}
    if not chains:
        chains = {" ".join(words[i : i + chain]) for i in range(max(1, len(words) - chain + 1))} if words else {text} - {""}
    return sorted(xxhash.xxh64_intdigest(c) - (1 << 63) for c in chains)


@F.pandas_udf(T.ArrayType(T.LongType()))
def signatures(texts: pd.Series) -> pd.Series:
    """:func:`signature_set` of each text; a null text is an empty one."""
    return texts.fillna("").map(signature_set)


def fingerprint(signatures: Column | str) -> Column:
    """The signatures as one text, 16 hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), ""))


def likeness(a: Column | str, b: Column | str, at_least: float = 0.0) -> Column:
    """The share of all signatures of two sets that both have; two empty sets are alike.

    Where the sizes alone keep it below ``at_least``, the sets are not compared,
    and it counts as 0.
    """
    sizes = F.size(a), F.size(b)
    most = F.least(*sizes) / F.greatest(*sizes, F.lit(1))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when((sizes[0] == 0) & (sizes[1] == 0), F.lit(1.0))
        .when((most < at_least) | (most == 0), F.lit(0.0))
        .otherwise(shared / (sizes[0] + sizes[1] - shared))
    )


def _link(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]], threshold: float) -> Iterator[tuple[int, int]]:
    """Links between alike sets of two tiles, as few as hold each group together."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while node != (node := root.setdefault(node, node)):
            root[node] = root[root[node]]
        return node

    nodes = np.array([node for node, _ in right])
    sizes = np.array([len(own) for _, own in right])
    every = np.concatenate([own for _, own in right])
    starts = np.cumsum(sizes) - sizes
    for node, own in left:
        near = (sizes >= threshold * len(own)) & (threshold * sizes <= len(own)) & (nodes != node)
        if near.any():
            shared = np.add.reduceat(np.isin(every, own), starts, dtype=np.int64)
            for other in nodes[near & (shared >= threshold * (sizes + len(own) - shared))].tolist():
                a, b = find(node), find(other)
                if a != b:
                    root[a] = b
                    yield node, other


def link_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: links that join all sets of ``node, signatures`` with a likeness of ``threshold`` or more.

    Two alike sets share one of the rarest signatures of each.  Sets meet under
    such a signature, and only with those in their own or the next range of sizes.
    A signature with many sets is split into tiles of 512 that meet in pairs.
    """
    rarity = F.array_sort(F.collect_list(F.struct("uses", "signature")))
    single = sets.select("node", F.explode("signatures").alias("signature"))
    uses = single.groupBy("signature").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # Signatures of one set alone come first in the order, and lead to no other set.
    shared = single.join(uses, "signature").groupBy("node").agg(rarity.alias("shared"))
    size = F.size("signatures")
    first = size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)) + 1 - (size - F.size("shared"))
    ranges = F.floor(F.log(size) / F.lit(math.log(1 / threshold)) + F.lit(1e-9))
    posted = (
        sets.join(shared, "node")
        .where(first > 0)
        .select("node", "signatures", ranges.alias("range"), F.explode(F.slice("shared", F.lit(1), first.cast("int"))["signature"]).alias("signature"))
    )
    posted = posted.select("node", "signatures", "signature", F.posexplode(F.array("range", F.col("range") + 1)).alias("guest", "range"))
    posted = written(posted, "posted-sets")
    keys = ["range", "signature"]
    parts = posted.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min("guest").alias("own")).where("rows > 1 and own = 0")
    parts = parts.select(*keys, F.ceil(F.col("rows") / TILE_ROWS).alias("parts"))
    tiles = (
        posted.join(parts, keys)
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .groupBy(*keys, "guest", "part")
        .agg(F.collect_list(F.struct("node", "signatures")).alias("sets"))
    )
    others = tiles.select(*keys, F.col("guest").alias("other_guest"), F.col("part").alias("other_part"), F.col("sets").alias("others"))
    pairs = tiles.where("guest = 0").join(others, keys).where("other_guest = 1 or other_part <= part").select("sets", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for column in (0, 1):
                    tile = batch.column(column)[row].values
                    own = tile.field("signatures")
                    sides.append(list(zip(tile.field("node").to_pylist(), (s.values.to_numpy(zero_copy_only=False) for s in own))))
                links = list(_link(*sides, threshold))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints have a likeness of ``threshold`` or more are
    linked, and ``component_id`` is the smallest ``doc_id`` that a chain of links
    reaches.  Equal texts, and all texts without content, are in one group.  A null
    ``doc_id`` counts as a negative number that the text decides.  Rows that repeat
    stay.  Other columns play no part.
    """
    marked = written(docs.select("doc_id", document_number().alias("number"), signatures("text").alias("signatures")), "signatures")
    sets = written(marked.groupBy("signatures").agg(F.min("number").alias("node")), "signature-sets")
    roots = components(link_sets(sets, threshold)).withColumnRenamed("root", "least")
    rooted = sets.join(roots, "node", "left").select("signatures", F.coalesce("least", "node").alias("component_id"))
    return marked.join(rooted, "signatures").select("doc_id", fingerprint("signatures").alias("fingerprint"), "component_id")
