"""Removing runs of lines that already occurred earlier in the corpus.

Each document is a sequence of line numbers.  Prefix doubling names the 1, 2,
4, ... lines from every position on; suffixes that agree in such names share a
prefix, and form an interval of the suffix array.  Within an interval all but
the first occurrence are copies.  Only prefixes that just reach the least number
of words matter, so few doublings suffice whatever the size of the corpus.

Shorter lines are copies too once many documents share them, such as licence
lines and menus.  Every line of a shared run is shared at least as widely, so
single lines are all there is to count.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straddlekit.llm.stages import row_key, unused_name

# Scripts that put no spaces between words: a Han or kana letter counts as a word, and so do four letters of Thai, Lao, Burmese or Khmer.
HAN = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
THAI = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
WORD = rf"[^\s{HAN}{THAI}]+|[{HAN}]|[{THAI}]{{1,4}}"


def _name(*parts: Column | str) -> Column:
    """128 bits that stand for the parts, in order."""
    return F.struct(F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts))


def _word_count(text: Column) -> Column:
    """Words of a text; the pattern for all scripts is slow, so only texts that need it meet it."""
    unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(r"[\u0e00-\u17ff\u3040-\x{3ffff}]")
    return F.when(unspaced, F.regexp_count(text, F.lit(WORD))).otherwise(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Runs of lines that hold ``least_words`` words and would not without their last or first line, and single ``short`` lines."""
    lines = docs.select("doc_id", "key", F.posexplode(F.split("text", "\n", -1)).alias("line", "words"))
    lines = (
        lines.where(F.col("words").rlike(r"\S"))
        .select("doc_id", "key", "line", _word_count(F.col("words")).alias("words"), F.col("words").rlike(r"[\p{L}\p{N}]").alias("spoken"), _name("words").alias("name0"))
        .dropDuplicates(["key", "line"])
    )
    ordered = Window.partitionBy("key").orderBy("line")
    lines = lines.withColumn("end", F.sum("words").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("begin", F.col("end") - F.col("words"))
    levels = least_words.bit_length()
    for k in range(1, levels):
        half = F.col(f"name{k - 1}")
        lines = lines.withColumn(f"name{k}", _name(half, F.lead(half, 1 << (k - 1)).over(ordered)))
    for k in range(levels):
        lines = lines.withColumn(f"back{k}", F.lag(f"name{k}", (1 << k) - 1).over(ordered))

    ahead = Window.partitionBy("key").orderBy("begin").rangeBetween(0, least_words - 1)
    behind = Window.partitionBy("key").orderBy("end").rangeBetween(1 - least_words, 0)
    names, backs = (F.struct(*[f"{side}{k}" for k in range(levels)]) for side in ("name", "back"))
    here = F.struct("line", "begin", "end", "spoken", names.alias("names"), backs.alias("backs"))
    lines = lines.select("doc_id", "key", "begin", "end", here.alias("here"))
    forward = F.struct(F.col("here").alias("first"), F.last("here").over(ahead).alias("last"), F.count("here").over(ahead).alias("lines"))
    backward = F.struct(F.first("here").over(behind).alias("first"), F.col("here").alias("last"), F.count("here").over(behind).alias("lines"))
    alone = F.struct(F.col("here").alias("first"), F.col("here").alias("last"), F.lit(1).cast("long").alias("lines"))
    words = F.col("run.last.end") - F.col("run.first.begin")
    runs = (
        lines.select("doc_id", "key", forward.alias("forward"), backward.alias("backward"), alone.alias("alone"))
        .select("doc_id", "key", F.posexplode(F.array("forward", "backward", "alone")).alias("kind", "run"))
        .withColumn("short", F.col("kind") == 2)
        .where(F.when(F.col("short"), (words < least_words) & F.col("run.first.spoken")).otherwise(words >= least_words))
        .where((F.col("kind") != 1) | (F.col("run.lines") > 1))  # a long line alone is already its forward run
    )
    run = lambda side, k: F.col(f"run.{side}")[f"{'names' if side == 'first' else 'backs'}"][f"{'name' if side == 'first' else 'back'}{k}"]
    covered = reduce(
        lambda rest, k: F.when(F.col("run.lines") >= (1 << k), F.struct(run("first", k).alias("x"), run("last", k).alias("y"))).otherwise(rest),
        range(levels),
        F.lit(None),
    )
    runs = runs.select(
        "doc_id", "key", F.col("run.first.line").alias("first"), F.col("run.last.line").alias("last"), "short", _name("run.lines", covered).alias("name")
    )
    # Plain numbers sort and hash faster than a struct.
    return runs.select("doc_id", "key", "first", "last", "short", F.col("name")["col1"].alias("name1"), F.col("name")["col2"].alias("name2"))


def repeated_runs(docs: DataFrame, least_words: int, many: int) -> DataFrame:
    """``key, runs``: for each document the maximal runs of lines to remove, as structs of first and last line."""
    runs = _runs(docs, least_words)
    place = F.struct("doc_id", "key", "first")
    by_document = runs.groupBy("name1", "name2", "short", "doc_id", "key").agg(F.min("first").alias("first"), F.max("first").alias("again"))
    firsts = (
        by_document.groupBy("name1", "name2", "short")
        .agg(F.min(place).alias("original"), F.max(F.struct("doc_id", "key", "again")).alias("latest"), F.count(F.lit(1)).alias("documents"))
        .where((F.col("original") < F.col("latest")) & (~F.col("short") | (F.col("documents") >= many)))
    )
    copies = runs.join(firsts.select("name1", "name2", "original"), ["name1", "name2"]).where(place > F.col("original")).select("key", "first", "last").distinct()
    earlier = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("int")
    merged = (
        copies.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(upto))
        .groupBy("key", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, least_words: int = 25, many: int = 20, share: float = 0.002) -> DataFrame:
    """``docs`` with ``text`` rid of repeated runs of lines, and ``removed_lines``.

    A run of whole lines with ``least_words`` words or more is removed wherever
    the same lines occurred earlier: in a document with a smaller ``doc_id``
    (null first), or further up.  Blank lines do not interrupt a run.  Shorter
    lines are removed in the same way if a ``share`` of all rows have them, and
    ``many`` documents at least, so a growing corpus keeps its ordinary lines.
    Rarer ones stay, and so do short lines without a letter or digit, such as
    closing brackets, and texts that are null or empty.  Rows that repeat both
    ``doc_id`` and ``text`` are one document and fare alike.  Other columns
    stay, except that a column ``removed_lines`` is replaced.
    """
    key, found = unused_name(docs, "key"), unused_name(docs, "runs")
    keyed = docs.drop("removed_lines").withColumn(key, row_key())
    many = max(many, ceil(share * docs.count()))
    runs = repeated_runs(keyed.select("doc_id", "text", F.col(key).alias("key")), least_words, many)
    joined = keyed.join(runs.toDF(key, found), key, "left")
    lines = F.split("text", "\n", -1)
    end_of = lambda i: F.when(i > 0, F.get(F.col(found), i - 1)["last"] + 1).otherwise(F.lit(0))
    start_of = lambda i: F.coalesce(F.get(F.col(found), i)["first"], F.size(lines))
    kept = F.transform(F.sequence(F.lit(0), F.size(found)), lambda i: F.slice(lines, end_of(i) + 1, start_of(i) - end_of(i)))
    removed = F.aggregate(found, F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    columns = [
        F.when(F.col(found).isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n")).alias("text") if c == "text" else F.col(c)
        for c in docs.columns
        if c != "removed_lines"
    ]
    return joined.select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))
