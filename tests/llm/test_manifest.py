"""The Merkle manifest against a plain one that walks each tree level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from straddlekit.llm.manifest import build_manifest, folded_root, proof_digests, record_hash

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, position string, hash string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(hashes):
    """The root and, for each leaf, the siblings of its path."""
    proofs, members = [""] * len(hashes), [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), 3)
        for start in runs:
            for place in range(start, min(start + 3, len(hashes))):
                others = hashes[start:place] + hashes[place + 1 : start + 3]
                for i in members[place]:
                    proofs[i] += "".join(others)
        members = [sum(members[s : s + 3], []) for s in runs]
        hashes = [sha("".join(hashes[s : s + 3])) for s in runs]
    return hashes[0], proofs


def plain_manifest(rows):
    order = lambda v: (v is not None, str(v or "").encode())
    groups = {}
    for row in sorted(rows, key=lambda r: (order(r[1]), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [(members, *plain_tree([leaf(r) for r in members])) for members in groups.values()]
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return sorted(
        (leaf(row), subroot, root, sha(proof + top))
        for (members, subroot, proofs), top in zip(trees, above)
        for row, proof in zip(members, proofs)
    )


def table(spark, rows):
    return spark.createDataFrame([(*row, "t", "p", "h", "r") for row in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [[1], [1, 10, 28, 2]])
def test_manifest_equals_a_plain_one(spark, sizes):
    rows = [(i * 7 % 101, [None, "a", "é", "B"][g], None, i, f"text\n{i}" if i % 5 else None) for g, n in enumerate(sizes) for i in range(n)]
    made = build_manifest(table(spark, rows), keep=["hash"])
    found = made.select("leaf", "subroot", "root", F.sha2(proof_digests("proof"), 256), "hash", folded_root("leaf", "proof").alias("folded"))
    found = found.collect()
    assert sorted(tuple(r)[:4] for r in found) == plain_manifest(rows)
    assert all(r["folded"] == r["root"] and r["hash"] == "h" for r in found)


def test_repeated_rows_missing_ids_and_long_texts_are_leaves(spark):
    rows = [(1, "s", "en", 1, "x"), (1, "s", "en", 1, "x"), (1, "s", "en", 1, "y"), (None, "s", None, None, ""), (2, "s", "en", 9, "ß" * 300_000)]
    found = build_manifest(table(spark, rows)).select("leaf", "subroot", "root", F.sha2(proof_digests("proof"), 256)).collect()
    assert sorted(map(tuple, found)) == plain_manifest(rows)


def test_a_changed_record_does_not_lead_to_the_root(spark):
    docs = table(spark, [(i, "s", "en", 1, f"{i}\n") for i in range(20)]).withColumn("found", record_hash(*FIELDS[:-1], F.rtrim("text")))
    docs = docs.withColumn("found", F.when(F.col("doc_id") == 3, record_hash(*FIELDS[:-1], F.lit("3"))).otherwise(record_hash(*FIELDS)))
    wrong = build_manifest(docs, keep=["found"]).where(folded_root("found", "proof") != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [3]


def test_an_empty_table_has_no_manifest(spark):
    assert build_manifest(table(spark, [])).collect() == []
