"""Structured Streaming versions of the quote and stock jobs.

Sources are folders that new Parquet files land in.  Each job keeps its
progress in a checkpoint folder, so it can be stopped at any point and started
again without losing or doubling rows, and ends with the same table as the
batch job over all files that landed.

* :func:`start_quote_cleaning` -- cleaning judges rows one by one, so it is a
  plain append to a file sink (exactly once through the sink's commit log).
* :func:`start_first_quotes` -- each micro-batch is merged into the first-quote
  table (:mod:`straddlekit.plans.first_quote_table`), which reads and writes the
  expiry months of the batch only.  Merging a replayed batch changes nothing.
* :func:`start_weekly_stock` -- each micro-batch is merged into the weekly stock
  table (:mod:`straddlekit.plans.weekly_stock_table`), which keeps the rows that
  the next days need and goes back in history for late rows only.  A batch that
  failed half-way is repaired by its replay.

A micro-batch whose rows come from all dates touches the whole table, however few
its rows.  Such a backlog should land in files of 100 MB or so, many to a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from straddlekit.operators import equity
from straddlekit.operators.quotes import clean_quotes
from straddlekit.plans.first_quote_table import merge_quotes
from straddlekit.plans.weekly_stock_table import merge_stock
from straddlekit.sources.tables import QUOTE_SCHEMA, STOCK_SCHEMA


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quote_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean quote files landing in ``source`` and append the kept rows to ``output``."""
    cleaned = clean_quotes(_source(spark, source, QUOTE_SCHEMA, max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now, None)


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed to a file-sink output folder (uncommitted files are ignored)."""
    return spark.read.parquet(output)


def start_first_quotes(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the first-quote table at ``table`` up to date as quote files land."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_quotes(batch.sparkSession, table, batch)

    writer = _source(spark, source, QUOTE_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now, None)


def start_weekly_stock(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    width: int = equity.VOLATILITY_WINDOW,
) -> StreamingQuery:
    """Keep the weekly stock table at ``table`` up to date as daily stock files land."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_stock(batch.sparkSession, table, batch, width)

    writer = _source(spark, source, STOCK_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now, None)
