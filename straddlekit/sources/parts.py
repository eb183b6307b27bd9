"""Tables in parts, such as months, that are replaced one by one.

Each part has two folders.  A replacement fills those that are not current, and
then a new list of parts names them, all at once.  A stop at any point therefore
leaves the table as it was, and the work can simply be done again.  The version of
a part tells whoever reads it whether it has changed.  One replacement at a time
may run on a table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from straddlekit.sources.sinks import matching_paths, read_note, write_note


class Part(NamedTuple):
    """The current version of a part, whether it has rows, and what its writer noted."""

    version: int
    filled: bool
    note: str


def _lists(spark: SparkSession, path: str) -> list[str]:
    return sorted(matching_paths(spark, f"{path}/_parts/????????"))


def list_parts(spark: SparkSession, path: str) -> dict[str, Part]:
    """All parts of the table at ``path``; none before its first replacement."""
    lists = _lists(spark, path)
    return {name: Part(*part) for name, part in json.loads(read_note(spark, lists[-1])).items()} if lists else {}


def read_parts(spark: SparkSession, path: str, by: str, schema: T.StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
    """The current rows of the given parts, or of all."""
    found = list_parts(spark, path)
    wanted = found.keys() if parts is None else found.keys() & set(parts)
    folders = [f"{path}/{by}={part}/slot={found[part].version % 2}" for part in sorted(wanted) if found[part].filled]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(df: DataFrame, path: str, by: str, parts: Iterable[str], notes: Mapping[str, str] | None = None) -> None:
    """Replace the given parts by the rows of ``df``, whose column ``by`` names a row's part.

    A part without rows becomes empty.  All rows must belong to one of ``parts``.
    Each part's rows are brought together first, so that it gets few files however
    many tasks computed it.
    ``notes`` holds a text to keep with each part.
    """
    spark = df.sparkSession
    found = list_parts(spark, path)
    following = {part: found[part].version + 1 if part in found else 1 for part in parts}
    if not following:
        return
    files = lambda: set(matching_paths(spark, f"{path}/{by}=*/slot=*/part-*"))
    before = files()
    slot = F.col(by).isin([part for part, version in following.items() if version % 2]).cast("int")
    (
        df.withColumn("slot", slot)
        .hint("rebalance", F.col(by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by, "slot")
        .parquet(path)
    )
    filled = {file.split("/")[-3].removeprefix(f"{by}=") for file in files() - before}
    found |= {part: Part(version, part in filled, (notes or {}).get(part, "")) for part, version in following.items()}
    write_note(spark, f"{path}/_parts/{len(_lists(spark, path)) + 1:08d}", json.dumps(found))
