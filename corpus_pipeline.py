"""From raw documents to token ids for training, in five stages.

Each stage gets the table the one before it wrote, and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straddlekit.llm import chunks, decontamination, lines, quality, queries, simhash
from straddlekit.llm.stages import table
from straddlekit.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = queries.quality_model(docs, table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where(F.col("score") >= queries.GOOD_SCORE).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier, and documents of which no word is left."""
    cleaned = lines.drop_repeated_lines(docs)
    left = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, words=3, radius=3).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    return chunks.encode_texts(docs, chunks.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the last one's written table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
