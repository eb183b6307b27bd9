"""Finding passwords, access keys and hex tokens through an inverted index of trigrams.

Each rule's expression yields a Boolean query over trigrams that any match must
contain.  The postings of those trigrams, brought together by document, name the
documents worth searching for a rule; a rule without such trigrams reads all.
"""

from __future__ import annotations

from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straddlekit.llm.stages import row_key

GAP = "\0"
BLOCK = 256


class Rule(NamedTuple):
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def _spellings(parsed) -> set[str]:
    """The texts an expression can match in lower case, with a gap where the text is open."""
    texts = {""}
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            parts = {chr(arg).lower()}
        elif name == "SUBPATTERN":
            parts = _spellings(arg[3])
        elif name == "BRANCH":
            parts = set().union(*map(_spellings, arg[1]))
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            parts = {""} | _spellings(arg[2])
        elif name == "MAX_REPEAT" and arg[0] > 0:
            parts = {GAP + x + GAP for x in _spellings(arg[2])}
        else:
            parts = {GAP}
        texts = {a + b for a in texts for b in parts}
    return texts


def trigram_query(pattern: str) -> set[frozenset[str]] | None:
    """Sets of trigrams, one of which every match holds in full; None if a match may hold none."""
    clauses = {
        frozenset(run[i : i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
        for text in _spellings(_parser.parse(pattern))
    }
    return None if frozenset() in clauses else clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, key``: a row for each document that holds the trigram in either case."""
    lowered = docs.select("key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "key")


def _running_sum(steps: Column) -> Column:
    """Running sums of an array, in blocks, so that the work stays small for very many steps."""

    def scan(values: Column) -> Column:
        grown = F.aggregate(
            values,
            F.array(F.lit(0).cast("long")),
            lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
        )
        return F.slice(grown, F.lit(2), F.size(values))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    count = F.ceil(F.size(steps) / F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)))
    ends = F.transform(blocks, total)
    based = F.arrays_zip(blocks.alias("block"), scan(ends).alias("upto"))
    return F.flatten(
        F.transform(based, lambda b: F.transform(scan(b["block"]), lambda x: x + b["upto"] - total(b["block"])))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches, leftmost first and not overlapping, as structs of start, order, end and kind."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    between = F.split(text, rule.pattern, -1)
    long = lambda column: F.length(column).cast("long")
    steps = F.transform(
        F.sequence(F.lit(1), F.size(hits)),
        lambda i: long(F.element_at(between, i)) + F.when(i > 1, long(F.get(hits, i - 2))).otherwise(F.lit(0)),
    )
    found = F.transform(
        F.arrays_zip(_running_sum(steps).alias("start"), hits.alias("hit"), values.alias("value")),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(order).alias("order"),
            (m["start"] + F.length(m["hit"])).alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.length(m["value"]).alias("size"),
        ),
    )
    kept = F.filter(found, lambda m: m["size"] >= rule.least)
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), kept)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every document: ``doc_id`` and ``secrets``.

    ``secrets`` is an array of ``start, order, end, kind, size``, sorted, in code
    points with the end exclusive; ``order`` is the rule's place in ``rules`` and
    ``size`` the length of the part that the rule measures.  A null or empty
    text has none.  Rows that repeat stay, each with its own result, and other
    columns of ``docs`` play no part.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", row_key())
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() if query for clause in query for t in clause})
    suspects = texts.withColumn("held", F.array().cast("array<string>"))
    if trigrams:
        held = trigram_postings(texts, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))
        suspects = texts.join(held, "key", "left")

    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        if query := queries[rule.kind]:
            clauses = [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(c))))) == len(c) for c in query]
            suspect = clauses[0]
            for clause in clauses[1:]:
                suspect = suspect | clause
            spans = F.when(suspect, spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,size:int>>")))
    return suspects.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
