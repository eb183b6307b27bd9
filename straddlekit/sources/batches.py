"""Tables that grow by batches, each of which counts once.

A batch has a folder of its own and is marked when it is whole.  Readers see marked
batches only.  A batch handed in again is left out, and one whose append was
stopped is written anew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.sources.sinks import add_mark, matching_paths

WHOLE = "_whole"


def appended_batches(spark: SparkSession, path: str) -> set[str]:
    """The ids of all batches in the table at ``path``."""
    return {mark.split("/")[-2].removeprefix("batch=") for mark in matching_paths(spark, f"{path}/batch=*/{WHOLE}")}


def append_batches(df: DataFrame, path: str, batches: Iterable[str]) -> None:
    """Append the rows of the named batches that the table does not hold yet.

    The column ``batch`` of ``df`` tells a row's batch.  Ids may have letters,
    digits, ``-`` and ``_``.  A batch without rows counts as appended too.
    """
    spark = df.sparkSession
    new = sorted(set(batches) - appended_batches(spark, path))
    if not new:
        return
    (
        df.where(F.col("batch").isin(new))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )
    for batch in new:
        add_mark(spark, f"{path}/batch={batch}", WHOLE)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, batches: Iterable[str] | None = None) -> DataFrame:
    """The rows of the given batches, or of all that were appended."""
    found = appended_batches(spark, path)
    folders = [f"{path}/batch={batch}" for batch in sorted(found if batches is None else found & set(batches))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
