"""Each corpus operation against a plain version on small tables.

All texts, keys and passwords here are made up for the tests.
"""

import re
import tracemalloc
import weakref
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.types import IntegerType
from tokenizers import Tokenizer

from straddlekit.llm import chunks, decontamination, lines, quality, secrets, sharding, simhash, suffix_index, token_files, vectors
from straddlekit.llm.components import components

SCHEMA = "doc_id bigint, text string, shard string, score string, key string"
RNG = np.random.default_rng(7)
WORDS = ["".join(RNG.choice(list("abcdeghilmnoprstuéß"), RNG.integers(2, 9))) for _ in range(400)]


def prose(words, seed):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words)) + "."


def peak_memory(run):
    """Bytes that Python and numpy hold at most while ``run`` works."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def rows():
    passage = prose(60, 1)
    texts = [prose(80, 2), passage + "\n" + prose(40, 3), prose(30, 4) + "\n" + passage, None, "", "  \n ", prose(80, 2), "x"]
    texts += [prose(2000, 5), "ab " * 300, "ß" * 500, passage.upper() + "\n\n" + passage + "\n" + passage]
    return list(enumerate(texts)) + [(3, None), (0, texts[0])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "q", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_a_plain_scan(docs, rows):
    found = {r["doc_id"]: bytes(r["text"]) for r in suffix_index.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in dict(rows).items():
        raw = (text or "").encode()
        drop = set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                drop.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        assert found[doc_id] == bytes(b for i, b in enumerate(raw) if i not in drop)


def test_repeated_lines_go_from_later_documents_only(docs, rows):
    found = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    texts = dict(rows)
    assert found[0]["text"] == texts[0] and found[3]["text"] is None and found[4]["text"] == ""
    assert found[2]["text"] == texts[2].split("\n")[0]
    assert found[6]["text"] == "" and found[6]["removed_lines"] == 1
    assert found[11]["text"] == texts[11].split("\n")[0] + "\n"
    assert found[0]["shard"] == "s"


def test_short_lines_join_to_a_repeated_run(spark):
    run = "\n".join(prose(6, 20 + i) for i in range(6))
    docs = spark.createDataFrame([(1, "one\n" + run), (2, run + "\ntwo"), (3, run.split("\n")[0])], "doc_id int, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {1: "one\n" + run, 2: "two", 3: run.split("\n")[0]}


def test_short_lines_go_once_many_documents_share_them(spark):
    texts = [f"{prose(8, 100 + i)}\nAll rights reserved.\n}}" + "\nSee below." * (i < 19) for i in range(20)]
    texts[5] += "\nAll rights reserved."
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (3, texts[3])], "doc_id int, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {i: t.replace("\nAll rights reserved.", "") if i else t for i, t in enumerate(texts)}


def test_a_line_is_common_by_its_share_of_documents(spark):
    def removed(size):
        texts = [f"{prose(8, 7000 + i)}" + "\nFrequent line." * (i % 4 == 0) + "\nSeldom line." * (i % 10 == 0) for i in range(size)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        return lines.drop_repeated_lines(docs, share=0.2).selectExpr("sum(removed_lines)").first()[0]

    assert [removed(size) for size in (100, 400)] == [24, 99]


def test_columns_of_any_name_stay(spark):
    names = ["key", "runs", "place", "found", "_key", "_number", "_found"]
    docs = spark.createDataFrame([(i, prose(40, 60 + i), *[f"{n}{i}" for n in names]) for i in range(2)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(1, prose(20, 70))], "item_id int, text string")
    for result in (lines.drop_repeated_lines(docs), simhash.drop_near_copies(docs), decontamination.find_leaks(docs, benchmark)):
        assert sorted(result.select(docs.columns).collect()) == sorted(docs.collect())


def test_documents_that_share_only_an_id_stay(spark):
    texts = [prose(40, 80), prose(40, 81), prose(40, 80)]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(None, prose(40, 82)), (2, texts[1])], "doc_id int, text string")
    found = [(r["doc_id"], r["text"]) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, prose(40, 82))], key=str)


def test_long_lines_without_spaces_are_removed(spark):
    texts = ["".join(chr(start + i * 7 % 40) for i in range(length)) for start, length in ((0x4E00, 30), (0x0E01, 120), (0x4E00, 20))]
    docs = spark.createDataFrame([(i, f"{i}\n{t}") for i, t in enumerate(texts + texts)], "doc_id int, text string")
    found = {r["doc_id"]: r["removed_lines"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_fingerprints_and_groups_match_all_pairs(docs, rows):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
        return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))

    prints = {i: plain(t) for i, t in rows}
    roots = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    roots[a] = min(roots[a], roots[b])
    found = simhash.near_copies(docs).collect()
    assert len(found) == len(rows)
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == roots[r["doc_id"]] for r in found)
    assert sorted(r["doc_id"] for r in simhash.drop_near_copies(docs).collect()) == sorted(set(roots.values()))


def test_links_join_near_fingerprints_across_tiles(spark):
    base = int(RNG.integers(0, 1 << 62))
    chain = [base, base ^ 0b111, base ^ 0b111111, base ^ (0b111 << 40)]
    frame = spark.createDataFrame([(x,) for x in chain + [~base]], "fingerprint bigint")
    found = {r["node"]: r["root"] for r in components(simhash.link_fingerprints(frame)).collect()}
    assert found == {x: min(chain) for x in chain if x != min(chain)}


def test_secrets_match_a_plain_search(spark):
    texts = [
        "é password = 'abcdefghijkl' TOKEN:short token=secret=abcdefghijklmnop",
        "AKIA" + "Q1" * 8 + " deadbeefdeadbeef0 api-key: x", None, "", "api_key=" + "k" * 12 + " " + "token=0123456789abcdef " * 700,
    ]
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    rules = [(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)]
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(rules) for m in re.finditer(p, text or "") if len(m[g]) >= n)
        assert [(s["start"], s["order"], s["end"]) for s in found[i]] == want


def test_leaks_are_found_exact_and_reworded(spark):
    item = prose(30, 40).split()
    reworded = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [prose(70, 41) + " " + ", ".join(item).replace("a", "A") + ". " + prose(70, 42), prose(50, 43) + " " + " ".join(reworded), prose(300, 44), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id int, text string")
    assert {r["doc_id"]: r["leaks"] for r in decontamination.find_leaks(docs, benchmark).collect()} == {0: [7], 1: [7], 2: [], 3: [], 4: []}
    assert all(r["leaks"] == [] for r in decontamination.find_leaks(docs, benchmark.limit(0)).collect())


def test_the_latent_space_takes_little_memory(spark):
    docs = spark.createDataFrame([(prose(300, 60 + i),) for i in range(8)], "text string")
    sketches = 2 * decontamination.ROWS * decontamination.BUCKETS * 8
    assert peak_memory(lambda: decontamination.latent_space(docs, [prose(30, 70)], 128)) < 3 * sketches


def test_short_items_of_a_large_benchmark_are_found(spark):
    items = [prose(15 + i % 6, 5000 + i) for i in range(4000)]
    reworded = [" ".join("other" if k % 5 == 2 else w for k, w in enumerate(item.split())) for item in items[:200]]
    texts = [f"{prose(60, 10_000 + i)} {item} {prose(60, 11_000 + i)}" for i, item in enumerate(items[:200] + reworded)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {r["doc_id"]: r["leaks"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert [i for i in found if i % 200 not in found[i]] == []


def test_encoding_equals_the_library_and_files_read_back(spark, docs, rows, tmp_out):
    path = chunks.tokenizer_path()
    library = Tokenizer.from_file(path)
    odd = ["H̱ don't I'LL 42 ...!! <|endoftext|>X y\tz", "\x1ca b", "Çà ÉTÉ,naïve! STRAßE ẞ µm ªº ½x e\u0301t × ÿŸ İi's l'été's"]
    texts = dict(rows) | {90 + i: t for i, t in enumerate(odd)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    encoded = chunks.encode_texts(docs, path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    assert {r["doc_id"]: r["text"] for r in chunks.decode_ids(encoded, path).collect()} == {i: library.decode(x, skip_special_tokens=False) for i, x in want.items()}
    token_files.write_token_files(docs, tmp_out + "/tokens", path, end_id=2, shard_bytes=4000)
    at = 0
    for row in token_files.read_token_files(spark, tmp_out + "/tokens").orderBy("doc_id").collect():
        assert (row["start"], row["n_tokens"]) == (at, len(want[row["doc_id"]]) + 1)
        at += row["n_tokens"]


def test_encoding_leaves_nothing_in_an_idle_worker(monkeypatch):
    made = []

    class Encoder(chunks.ChunkEncoder):
        def __init__(self, words):
            super().__init__(words)
            made.append(weakref.ref(self))

    class Docs:
        schema = {"doc_id": SimpleNamespace(dataType=IntegerType())}

        def select(self, *columns):
            return self

        def mapInArrow(self, compute, schema):
            return [batch.num_rows for batch in compute(iter([pa.record_batch({"doc_id": [1], "text": [prose(30, 1)]})]))]

    monkeypatch.setattr(chunks, "ChunkEncoder", Encoder)
    assert chunks.encode_texts(Docs(), chunks.tokenizer_path()) == [1]
    assert [encoder() for encoder in made] == [None]


def test_wavelet_matrix_reads_counts_and_finds():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint16)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    places = np.flatnonzero(ids == ids[1234])
    assert [matrix.access(i) for i in (0, 511, 512, 4999)] == ids[[0, 511, 512, 4999]].tolist()
    assert matrix.count(int(ids[1234]), 100, 4000) == ((places >= 100) & (places < 4000)).sum()
    assert [matrix.find(int(ids[1234]), k) for k in range(len(places))] == places.tolist()


def test_nearest_vectors_match_all_pairs(spark):
    points = RNG.standard_normal((300, 16)).astype(np.float32)
    points[10:30] = points[5]
    data = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16)]
    frame = spark.createDataFrame(data, "vec_id bigint, embedding array<float>")
    found = vectors.nearest_vectors(frame, frame.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect()
    exact = points.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 5):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        hits += len(set(np.lexsort((np.arange(300), -scores))[:5]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_shards_are_gapless_and_grow_by_moves_into_the_new_one(docs, rows):
    found = sharding.place_records(docs, [1.0, 2.0], grown=[1.0, 2.0, 1.0]).collect()
    assert len(found) == len(rows)
    for shard in (0, 1):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    assert all(r["grown_shard"] in (r["shard"], 2) for r in found)


def test_classifier_tells_held_out_texts_apart(spark, docs):
    good, bad = ([make(100 * k + i) for i in range(80)] for k, make in enumerate((lambda s: prose(40, s), lambda s: prose(40, s).replace(" ", "$$ "))))
    model = quality.train(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    held = spark.createDataFrame([(i, t) for i, t in enumerate(good[60:] + bad[60:])], "doc_id int, text string")
    right = [(r["score"] >= 0.5) == (r["doc_id"] < 20) for r in quality.score(held, model).collect()]
    assert sum(right) >= 38
    assert all(0 <= r["score"] <= 1 for r in quality.score(docs, model).collect())


def test_features_of_training_texts_wait_on_disk():
    texts = [prose(1000, i) for i in range(200)]
    few, many = (peak_memory(lambda: quality.train(texts[:n], [0, 1] * (n // 2), size=1, epochs=1)) for n in (20, 200))
    assert many < few + (1 << 20)


def test_long_training_texts_count_all_their_blocks():
    text = " ".join(prose(20_000, i) for i in range(6))
    blocks = [quality.features(block) for block in quality._blocks(text.encode())]
    rows, counts = np.unique(np.concatenate(blocks), return_counts=True)
    (found, share), (none, _) = quality._shares([text, None])
    assert len(blocks) > 1 and (found == rows).all() and np.allclose(share, counts / counts.sum()) and len(none) == 0


def test_empty_tables_give_empty_results(empty):
    path = chunks.tokenizer_path()
    results = [
        suffix_index.remove_repeats(empty), lines.drop_repeated_lines(empty), simhash.near_copies(empty), secrets.find_secrets(empty),
        chunks.encode_digests(empty, path), sharding.place_records(empty, [1.0]), quality.score(empty, quality.fit(empty, empty.selectExpr("doc_id", "1 label"))),
    ]
    assert all(r.count() == 0 for r in results)
