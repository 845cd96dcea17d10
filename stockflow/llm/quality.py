"""Rule-based quality filtering with a ledger of failed rules.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is
applied, changed or taken apart later without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Rules in bit order: a document fails a rule where its condition on the measurements holds.
#: Append new rules at the end, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "no_letters": "NOT has_letter",
}
BASE_RULES = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {"base-1": BASE_RULES, "full-1": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(name) for name in rules)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside any run of five words that occurs twice or more in the array, first run included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        repeats = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, i: (x["run"] == F.get(s, i + 1)["run"]) | (
                (i > 0) & (x["run"] == F.get(s, F.greatest(i - 1, F.lit(0)))["run"]))),
            lambda x: x["at"]))
        return let(F.sort_array(repeats), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    found = let(hashes, lambda h: let(windows(h), lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Adds the measurements that the rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    counted = docs.select(
        "doc_id",
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        text.rlike(r"\p{L}").alias("has_letter"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("by_line"),
        let(words, lambda x: F.struct(
            F.size(x).cast("long").alias("n_words"),
            repeated_window_words(x).alias("n_repeat_words"))).alias("by_word"))
    return counted.select("doc_id", "by_word.*", "by_line.*", "word_chars", "n_symbols", "has_letter")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, the measurements and ``failed``, a bit per failed rule.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts have no words and so fail ``few_words`` and ``no_letters``.  Repeated
    rows are measured each; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return measured(docs).withColumn("failed", reduce(Column.bitwiseOR, bits))


def fails(rules: tuple[str, ...]) -> Column:
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from the ledger alone: documents that fail it (``n_failed``)
    and documents that would be kept without it (``n_only``)."""
    rules = POLICIES[policy]
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                               for r in rules])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "count", each)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    rows = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_RULES).alias("base_failed"), (~fails(POLICIES["full-1"])).alias("kept"), "failed")
