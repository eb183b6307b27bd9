"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.llm import chunks, decontamination, lines, quality, secrets, sharding, simhash, suffix_index, token_files, vectors
from straddlekit.llm.stages import table
from straddlekit.session import run_dir

GOOD_SCORE = 0.3


def held_out() -> Column:
    """One document in five, by its id, never used to learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The classifier of ``labels.quality``, learned from documents that are not held out."""
    labels = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, labels)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is of good quality, and the decision that follows."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, table(spark, base, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds passwords, access keys and hex tokens, with counts and a digest."""
    found = secrets.find_secrets(table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = secrets.span_text(F.col("secrets"))
    return found.select(
        "doc_id", *[count(rule.kind) for rule in secrets.RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash and the group of near copies it belongs to."""
    found = simhash.near_copies(table(spark, base, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place among eight equal shards, and its shard among nine."""
    placed = sharding.place_records(table(spark, base, "documents"), [1.0] * 8, grown=[1.0] * 9)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without lines that occurred earlier, in runs of 25 words or more or in 20 documents or more."""
    return lines.drop_repeated_lines(table(spark, base, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    found = decontamination.find_leaks(table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.array_sort("leaks").alias("item_ids"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all texts as token files and list each document's place and checksum, as read back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, base, "documents"), path, chunks.tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, path)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text decoded from them."""
    return chunks.encode_digests(table(spark, base, "documents"), chunks.tokenizer_path())


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by cosine."""
    rows = table(spark, base, "embeddings")
    return vectors.nearest_vectors(rows, rows.where("vec_id % 50 = 0"), top=5)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred earlier."""
    kept = suffix_index.remove_repeats(table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
