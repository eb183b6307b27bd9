"""Fingerprints from common words against plain sets, on made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from straddlekit.llm import spots

SCHEMA = "doc_id bigint, text string, node string, signatures string, number string, range string"
WORDS = ["the", "of", "und", "la", "is"] + ["".join(w) for w in np.random.default_rng(5).choice(list("abcdefgh"), (60, 5))]


def prose(words, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def alike(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def rows():
    texts = [prose(n, n) for n in range(20, 420, 25)]
    for seed, text in enumerate(list(texts)):
        words = text.split()
        for changes in range(4):
            words[np.random.default_rng(seed + changes).integers(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[3], None, "", "??", "!", "one two", "one two three four five", prose(30_000, 8), "x" * 100_000]
    return [*enumerate(texts), (3, texts[3]), (5, texts[6])]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "n", "s", "m", "r") for r in rows], SCHEMA)


def test_groups_equal_those_from_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(spots, "TILE_ROWS", 8)
    sets = [(i, frozenset(spots.signature_set(t or ""))) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if alike(sets[a][1], sets[b][1]) >= 0.8 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(i for (i, _), own in zip(rows, group) if own == g) for g in set(group)}
    found = spots.near_copies(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted((i, least[g]) for (i, _), g in zip(rows, group))
    assert 20 < len(least) < 60


def test_likeness_is_the_share_of_common_signatures(spark, rows):
    pairs = [(a, b) for _, a in rows[::9] for _, b in rows[::7]]
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", *[spots.signatures(c).alias(f"{c}s") for c in "ab"])
    found = df.select("a", "b", spots.likeness("as", "bs").alias("all"), spots.likeness("as", "bs", 0.8).alias("near")).collect()
    for r in found:
        expected = alike(*(set(spots.signature_set(r[c] or "")) for c in "ab"))
        assert r["all"] == pytest.approx(expected)
        assert r["near"] == r["all"] or r["near"] == 0 and expected < 0.8


def test_common_words_start_chains_of_content_words():
    chains = spots.signature_set("The cat, and dog: HOUSE of tree")
    assert len(chains) == 2 and set(chains) == set(spots.signature_set("the cat dog house") + spots.signature_set("AND dog house tree"))
    assert spots.signature_set("x z the cat dog house") == spots.signature_set("the cat dog house z")
    assert spots.signature_set("") == []


def test_fingerprints_of_equal_texts_are_equal(spark, rows):
    found = frame(spark, rows).select("text", spots.fingerprint(spots.signatures("text")).alias("print")).distinct().collect()
    assert len({r["text"] for r in found}) == len(found)
    assert all(len(r["print"]) % 16 == 0 for r in found)


def test_no_documents_give_no_groups(spark):
    assert spots.near_copies(frame(spark, [])).collect() == []
