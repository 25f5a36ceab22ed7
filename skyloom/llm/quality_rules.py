"""Quality rules as a cascade that stops at the first rule a document fails.

Each rule is a condition that rejects a document.  On a sample, every rule is timed and the share it
rejects is counted; the rules then run in order of rejections for their cost, so most bad documents
never reach a dear rule.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import WORD, documents, free_names, stored

SPAN = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates `value` once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def characters(text: Column, which: str) -> Column:
    """How many characters of `which` a text holds; texts with none are told by a plain search."""
    return F.when(text.rlike(f"[{which}]"), F.length(text) - F.length(F.translate(text, which, ""))).otherwise(0)


def low_bits(n: Column) -> Column:
    """The least number of the form 2^k - 1 that is above n."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of 8 words which occurs at least twice in the text, its first place included."""
    def covered(runs: Column, low: Column) -> Column:
        def marked(order: Column) -> Column:
            run = lambda i: F.get(runs, F.get(order, i).bitwiseAND(low).cast("int"))
            again = F.filter(order, lambda _, i: run(i).eqNullSafe(run(i + 1)) | ((i > 0) & run(i).eqNullSafe(run(F.abs(i - 1)))))
            return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low).cast("int")))

        # Runs are sorted as numbers whose lowest bits give their place, so equal runs become neighbours.
        order = F.sort_array(F.transform(runs, lambda run, i: (run - run.bitwiseAND(low)).bitwiseOR(i.cast("long"))))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(let(order, marked), start, lambda a, at: F.struct(
            (at + SPAN).alias("end"), (a["n"] + at + SPAN - F.greatest(a["end"], at)).alias("n")), lambda a: a["n"])

    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - SPAN), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SPAN)]))
    return F.when(F.size(words) > SPAN, let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), let(low_bits(F.size(r)), lambda low: covered(r, low))).otherwise(0))).otherwise(0)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    words = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
        F.size(F.filter(w, lambda word, i: word == F.get(w, i + 1))).cast("long").alias("n_doubled")))
    return {"counts": words, "n_symbols": characters(text, "#*$%&|<>"), "n_dup_lines": lines}


def measure(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_doubled (all long)."""
    (counts,) = free_names(docs, "counts")
    found = text_measures(F.col("text"))
    names = ["n_symbols", "n_dup_lines"]
    inner = ["n_words", "word_chars", "n_repeat_words", "n_doubled"]
    return docs.drop(*names, *inner).withColumns(
        {counts: found["counts"]} | {n: found[n].cast("long") for n in names}
    ).withColumns({n: F.col(f"{counts}.{n}") for n in inner}).drop(counts)


#: Conditions on measured documents; true rejects.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "repeated lines": lambda: (F.col("n_dup_lines") > 3) & (F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n"))),
    "doubled words": lambda: F.col("n_doubled") > 0.2 * F.col("n_words"),
    "word length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 12 * F.col("n_words")),
    "capitals": lambda: F.regexp_count("text", F.lit("[A-Z]{4}")) > 0.2 * F.col("n_words"),
    "exclamations": lambda: F.regexp_count("text", F.lit("!")) > 0.2 * F.col("n_words"),
}


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those with most rejections for their time on `sample` first."""
    found = []
    for name, rejects in rules.items():
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        found.append((-share / max(time.perf_counter() - began, 1e-3), name))
    return [name for _, name in sorted(found)]


def cascade(rules: list[Column]) -> Column:
    """True unless a rule rejects; later rules are only evaluated where earlier ones let a document pass."""
    verdict = F.when(F.lit(False), False)
    for rejects in rules:
        verdict = verdict.when(F.coalesce(rejects, F.lit(False)), False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, sample_share: float = 0.01) -> DataFrame:
    """Adds the measures of `measure`, base_failed and kept to every document.

    base_failed: fewer than 20 words, or over 30% of them in repeated runs of 8.  kept: neither
    base_failed nor rejected by a rule.  Null and empty texts fail; a rule that gives null does not reject.
    """
    rules = rules or {name: rule() for name, rule in RULES.items()}
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    sample = stored(measure(docs.select("text").sample(sample_share, seed=1)), "rule-sample")
    order = order_rules(sample, rules)
    return measure(docs).withColumn("base_failed", base).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade([rules[name] for name in order])))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
