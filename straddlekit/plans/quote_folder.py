"""Cleaning a folder of quote files that new files keep landing in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.operators.quotes import clean_quotes
from straddlekit.sources.batches import append_batches, appended_batches, read_batches
from straddlekit.sources.exports import QUOTE_REQUIRED, import_files
from straddlekit.sources.sinks import file_uris
from straddlekit.sources.tables import CLEAN_QUOTE_SCHEMA, QUOTE_SCHEMA

PLACE = [T.StructField("file", T.StringType()), T.StructField("file_line", T.LongType())]
CLEANED_SCHEMA = T.StructType([*CLEAN_QUOTE_SCHEMA.fields, *PLACE])
REJECTED_SCHEMA = T.StructType([*PLACE, T.StructField("line", T.StringType())])


def append_quote_files(spark: SparkSession, paths: list[str], place: str) -> None:
    """Append the clean quotes of each CSV file that matches ``paths`` and is new to the table at ``place``.

    A file is known by its path and counts once, however often it is handed in.
    All new files are read in one job.  Broken lines go to a table of their own.
    """
    uris = file_uris(spark, paths)
    batches = {hashlib.sha256(uri.encode()).hexdigest()[:32]: uri for uri in uris}
    new = batches.keys() - appended_batches(spark, f"{place}/clean")
    if not new:
        return
    rows, rejected = import_files(spark, sorted(uris[batches[b]] for b in new), QUOTE_SCHEMA, QUOTE_REQUIRED)
    batch = F.substring(F.sha2("file", 256), 1, 32)
    # The clean quotes come last: once they are in, the file is done.
    append_batches(rejected.withColumn("batch", batch), f"{place}/rejected", new)
    append_batches(clean_quotes(rows, keep=["file", "file_line"]).withColumn("batch", batch), f"{place}/clean", new)


def read_clean_quotes(spark: SparkSession, place: str) -> DataFrame:
    """The clean quotes of all appended files, with ``file`` and ``file_line``."""
    return read_batches(spark, f"{place}/clean", CLEANED_SCHEMA)


def read_rejected_lines(spark: SparkSession, place: str) -> DataFrame:
    """The broken lines of all appended files: ``file, file_line, line``."""
    return read_batches(spark, f"{place}/rejected", REJECTED_SCHEMA)
