"""A manifest of a dataset as a Merkle tree, with a proof for every record.

Each record's hash is a leaf.  Three neighbours hash into their parent, up to
one root for each group of records and one root over all groups.  A record's
proof holds the siblings on its way up.  Whoever has the root can check a record
with its proof alone, and a changed record no longer leads to the root.

Proofs come from pointer jumping: a node knows the siblings up to some ancestor,
and takes over what that ancestor knows, so the distance doubles in each join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.functions.nulls import null_safe_join
from straddlekit.operators.numbering import numbered
from straddlekit.session import written

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*fields: Column | str) -> Column:
    """SHA-256 over the fields, each with its length in bytes in front; a null has a mark of its own."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(
        proof,
        F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256),
    )


def proof_digests(proof: Column | str) -> Column:
    """All siblings of a proof as one text, from the leaf's to those below the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), "")


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add the hashes of each node's run of neighbours and ``steps``, the siblings left and right of it."""
    run = Window.partitionBy("tree", F.expr(f"position div {FANOUT}"))
    place = F.col("position") % FANOUT
    side = lambda start, length: F.unhex(F.array_join(F.slice("run", start, length), ""))
    step = F.struct(side(F.lit(1), place).alias("left"), side(place + 2, F.lit(FANOUT)).alias("right"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "hash")).over(run))
    return level.withColumn("run", ordered["hash"]).withColumn("steps", F.when(F.col("size") > 1, F.array(step)).otherwise(F.array()))


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs of the leaves of many trees, and the trees' roots.

    ``leaves`` holds ``tree``, ``position``, ``size`` (the tree's leaves), ``hash``
    and ``record``, which comes back with ``steps``.
    """
    level = written(_with_siblings(leaves), "manifest-level")
    width = level.agg(F.max("size")).first()[0] or 0
    levels = [level]
    while width > 1:
        parents = level.where(f"size > 1 and position % {FANOUT} = 0").select(
            "tree",
            F.expr(f"position div {FANOUT}").alias("position"),
            F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            F.sha2(F.array_join("run", ""), 256).alias("hash"),
        )
        level = written(_with_siblings(parents), "manifest-level")
        levels.append(level)
        width = -(-width // FANOUT)

    nodes = None
    for height, level in enumerate(levels):
        level = level.drop("run").withColumn("height", F.lit(height))
        nodes = level if nodes is None else nodes.unionByName(level, allowMissingColumns=True)
    roots = nodes.where("size = 1").select("tree", "hash")

    distance = 1
    while distance < len(levels):
        # Only nodes at whole multiples of the distance are anyone's ancestor from here on.
        further = nodes.where(F.col("height") % (2 * distance) == distance).select(
            "tree", (F.col("height") - distance).alias("height"), F.col("position").alias("ancestor"), F.col("steps").alias("more")
        )
        near = nodes.where(F.col("height") % (2 * distance) == 0)
        near = near.withColumn("ancestor", F.expr(f"position div {FANOUT**distance}L"))
        joined = near.join(further, ["tree", "height", "ancestor"], "left")
        nodes = written(
            joined.withColumn("steps", F.concat("steps", F.coalesce("more", F.array()))).drop("ancestor", "more"), "manifest-steps"
        )
        distance *= 2
    return nodes.where("height = 0").select("tree", "record", "steps"), roots


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "source", keep: Sequence[str] = ()
) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every record, and the columns named in ``keep``.

    Leaves follow each other by ``key`` within a ``group``, and groups by name; a
    null comes first in both.  ``proof`` lists the siblings left and right of the
    path, from the leaf up to the root.  Rows that repeat are leaves of their
    own, next to each other, and a group of one record has its leaf for a root.
    An empty table has no root and gives no row.  Other columns play no part.
    """
    record = F.struct(F.col(key), record_hash(*fields).alias("leaf"), *keep)
    leaves = written(docs.select(F.col(group).alias("group"), F.col(key).alias("key"), record.alias("record")), "leaves")
    groups = numbered(leaves.select("group").distinct(), ["group"])
    trees = groups.select("group", F.col("position").alias("tree"))
    leaves = null_safe_join(leaves, trees, ["group"], "inner").select("tree", "key", F.col("record.leaf").alias("hash"), "record")
    proofs, subroots = _prove(numbered(leaves, ["key", "hash"], within=["tree"]).drop("key"))

    tops = subroots.join(groups.withColumnRenamed("position", "tree"), "tree")
    tops = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("position"), "size", "hash", F.struct("tree", "hash").alias("record"))
    upper, top = _prove(tops)
    root = top.first()
    upper = upper.select(
        F.col("record.tree").alias("tree"),
        F.col("record.hash").alias("subroot"),
        F.lit(root["hash"] if root else None).cast("string").alias("root"),
        F.col("steps").alias("more"),
    )
    return proofs.join(upper, "tree").select("record.*", "subroot", "root", F.concat("steps", "more").alias("proof"))
