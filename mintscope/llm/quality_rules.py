"""Quality rules for web text, run as a cascade that stops at the first rejection.

Each rule is a SQL expression over the statistics of a text.  On a sample, every
rule's running time and share of rejected documents are measured; the rules then
run in order of rejections per second, so that most bad documents cost little.
The order changes only the cost: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import id_and_text, read_corpus

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Documents in the sample that orders the rules.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which ``fails`` holds, a SQL expression over :func:`text_statistics`."""

    name: str
    fails: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * size(split(text, '\\n'))"),
    Rule("capitals", "length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) < 0.5 * length(text)"),
    Rule("digits", "length(translate(text, '0123456789', '')) < 0.7 * length(text)"),
    Rule("marks", "length(translate(text, '!?', '')) < length(text) - 0.3 * n_words"),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the counts that the rules read.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts the words
    inside three-word windows that occur twice or more in the text, the first included:
    windows are hashed and sorted with their places, so equal ones become neighbours.
    An empty text has zero of everything.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    counted = docs.select(
        "doc_id",
        "text",
        words.alias("words"),
        lines.alias("lines"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
    )
    windows = F.expr(
        "case when size(words) < 3 then array() else sort_array(transform(sequence(0, size(words) - 3), "
        "i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i))) end"
    )
    windowed = counted.select(
        "doc_id",
        "text",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeated = F.expr(
        "transform(filter(windows, (w, k) -> w.h = get(windows, k - 1).h or w.h = get(windows, k + 1).h), w -> w.i)"
    )
    places = windowed.select(*(c for c in windowed.columns if c != "windows"), repeated.alias("places"))
    covered = F.expr("size(array_distinct(concat(places, transform(places, i -> i + 1), transform(places, i -> i + 2))))")
    return places.select(*(c for c in places.columns if c != "places"), covered.cast("long").alias("n_repeat_words"))


def order_rules(statistics: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """``rules`` by rejections per second on ``statistics``, a sample; the most worthwhile first."""
    sample = statistics.persist()
    try:
        sample.count()
        worth = {}
        for rule in rules:
            rejected = sample.agg(F.count_if(F.expr(rule.fails)))
            rejected.first()  # compiles the expression
            start = time.perf_counter()
            worth[rule.name] = (1 + rejected.first()[0]) / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a document, null if none does; later rules aren't evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(F.expr(rule.fails), F.lit(rule.name))
    return verdict.otherwise(F.lit(None)) if rules else F.lit(None).cast("string")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the statistics of its text, and ``rejected_by``: a rule's name, or null where the document is kept.

    Rows keep their number: repeated documents are judged each.  A null text is an empty one.
    """
    rows = id_and_text(docs)
    sample = text_statistics(rows.sample(0.05, seed=1).limit(SAMPLE_ROWS))
    return text_statistics(rows).withColumn("rejected_by", first_failure(order_rules(sample, rules))).drop("text")


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether it passes: long and varied enough, and no rule rejects it."""
    judged = apply_rules(read_corpus(spark, tables_dir))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.col("rejected_by").isNull()).alias("kept"),
        "rejected_by",
    )
