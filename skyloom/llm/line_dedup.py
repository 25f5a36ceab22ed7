"""Removes lines that nearly repeat an earlier line, by an exact similarity join on their sets of words.

Two lines match if they share enough of their words (Jaccard similarity).  With the words of each line in
one order, rare ones first, two matching lines must share a word among their first few.  So only those
words are joined on.  Where very many lines share one, it is joined on together with the next word that both
lines have.  How many words lines have, and where in them the shared word stands, rule out most pairs before
the words themselves are compared, and so does a 64-bit sketch of each set.  Lines with equal words are
settled by grouping.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import WORD, documents, free_names, own_columns, stored

#: Word counts are kept for 2^20 groups of words; they only order words, so groups need not be pure.
GROUP_BITS = 20
#: Rows up to which the lines to compare are sent to all tasks instead of being shuffled.
SMALL = 1_000_000
#: Lines that share a rare word, or two words, are all compared with each other up to this number.
COMMON = 200
#: Early lines for each two words above that number with which the others are compared first.
EARLY = 8
#: One line in so many is looked at to find these words.
PART = 16
#: The index of words is joined in so many passes, so that only a part of it is on disk at a time.
PASSES = 2


def line_words(line: Column) -> Column:
    """Distinct words of a line as sorted 64-bit hashes; case does not matter."""
    return F.sort_array(F.array_distinct(F.transform(F.regexp_extract_all(F.lower(line), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))))


def with_words(line: Column, body: Callable[[Column], Column]) -> Column:
    """Generates the struct that `body` makes of a line's words; the words are worked out once a line."""
    return F.inline(F.transform(F.array(line_words(line)), body))


def _group(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - GROUP_BITS).cast("int")


def rarity_levels(counts: dict[int, int]) -> bytes:
    """A byte for each group of words: 0 for words of at most one line, then 4 levels for each doubling of the count."""
    levels = bytearray(1 << GROUP_BITS)
    for group, count in counts.items():
        levels[group] = min(127, round(4 * math.log2(count)))
    return bytes(levels)


def by_rarity(words: Column, levels: Column) -> Column:
    """Words as numbers that sort by rarity: the level of a word above 56 bits of its hash."""
    level = lambda w: F.ascii(F.substring(levels, _group(w) + 1, F.lit(1)).cast("string")).cast("long")
    return F.sort_array(F.transform(words, lambda w: F.shiftleft(level(w), 56).bitwiseOR(w.bitwiseAND(F.lit((1 << 56) - 1)))))


def parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words fall on it.

    Two sets differ in at least as many words as their parities differ in bits.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63).cast("long")).cast("int"))))


def parities(words: Column) -> Column:
    """The `parity` of each of 8 classes of words."""
    return F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: parity(
        F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(7).cast("long")) == i)))


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line; a null text has one empty line."""
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))


def find_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For each doc_id: n_lines, and removed_lines, the numbers (from 0) of lines that match an earlier one.

    Earlier means a smaller doc_id, then a smaller line number; a null doc_id comes first.  A line matches if at
    least `similarity` of all different words of both are in both.  Lines without words never match.
    Rows with one doc_id count as one document whose lines may stand in the same place.
    """
    place = F.struct("doc_id", "line_no")
    each = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    counts = docs.select(each.alias("w")).groupBy(_group(F.xxhash64("w")).alias("g")).count().toArrow()
    levels = F.lit(rarity_levels(dict(zip(*(c.to_pylist() for c in counts.columns)))))
    kept = lambda w: F.size(w) - F.ceil(F.lit(similarity) * F.size(w) - 1e-9).cast("int") + 1
    marked = stored(
        split_lines(docs).select("doc_id", "line_no", with_words(F.col("line"), lambda w: F.struct(
            F.size(w).alias("n"), F.xxhash64(w).alias("words"), parity(w).alias("odd"),
            F.slice(by_rarity(w, levels), F.lit(1), kept(w) + 1).alias("rarest")))),
        "line-sets")
    firsts = stored(marked.where("n > 0").groupBy("words").agg(
        F.min(place).alias("first"), *[F.first(c).alias(c) for c in ("n", "odd", "rarest")]), "line-firsts")

    # Sets that can only match equal sets have been settled by grouping.
    shortest = next(n for n in itertools.count(1) if n >= similarity * (n + 1) - 1e-9)
    long = firsts.where(F.col("n") >= shortest)

    must_share = lambda n: F.ceil(F.lit(similarity) * n - 1e-9).cast("int")

    def heads(lines: DataFrame, *more: str) -> DataFrame:
        """A row for each word that may be the first one shared; a word of one line alone leads to no other line."""
        return lines.select("words", "n", "odd", *more, F.posexplode("rarest").alias("at", "word")).where(
            (F.shiftright("word", 56) > 0) & (F.col("at") <= F.col("n") - must_share(F.col("n"))))

    def common(some: DataFrame, name: str) -> DataFrame:
        """Values of `word` that very many lines have, told from `some`, a part of the lines.

        A word that this misses costs time, but no match.
        """
        return stored(some.groupBy("word").count().where(F.col("count") * PART > COMMON).select("word"), name)

    part = long.where(F.pmod("words", F.lit(PART)) == 0)
    many = common(heads(part), "common-words")

    def doubles(lines: DataFrame, *more: str) -> DataFrame:
        """`heads` of common words, each with every word that may be the second one shared, as one hash."""
        both = F.transform(F.slice("rarest", F.col("at") + 2, F.size("rarest")), lambda w: F.xxhash64("word", w))
        # Very short lines may share only one word.
        each = F.when(must_share(F.col("n")) < 2, F.concat(both, F.array("word"))).otherwise(both)
        return heads(lines, "rarest", *more).join(many, "word", "left_semi").select("words", "n", "odd", "at", *more, F.explode(each).alias("word"))

    crowds = common(doubles(part), "common-pairs")

    def candidates(one: DataFrame, other: DataFrame, order: str) -> DataFrame:
        """(a, b) of lines that share a word and may be similar enough, a's `order` below b's."""
        fields = dict.fromkeys(["words", "n", "at", "odd", order])
        a, b = (df.select("word", *[F.col(c).alias(f"{c}_{s}") for c in fields]) for df, s in ((one, "a"), (other, "b")))
        total = F.col("n_a") + F.col("n_b")
        shared = F.ceil(total * similarity / (1 + similarity) - 1e-9)
        return a.join(b, "word").where(
            (F.col(f"{order}_a") < F.col(f"{order}_b"))
            & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
            # All shared words stand at or after the first one, in both lines; other shared words need not lead here.
            & (F.col("n_a") - F.col("at_a") >= shared) & (F.col("n_b") - F.col("at_b") >= shared)
            & (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= total - 2 * shared)
        ).select(F.col("words_a").alias("a"), F.col("words_b").alias("b"))

    def matched(*found: DataFrame) -> DataFrame:
        """The words of lines that are similar enough to an earlier partner."""
        pairs = functools.reduce(DataFrame.unionByName, [stored(f.distinct(), "line-pairs") for f in found])
        asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("words")).distinct().join(firsts, "words").select(
            F.col("words").alias("asked"), "first", F.col("first.doc_id").alias("id"), F.col("first.line_no").alias("at")), "asked-lines")
        if asked.count() <= SMALL:
            asked = F.broadcast(asked)
        # Rows that share a doc_id have several lines in one place, so the words must agree as well.
        lines = split_lines(docs).join(asked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("line_no") == F.col("at")))
        known = stored(lines.select("asked", "first", with_words(F.col("line"), lambda w: F.struct(
            F.xxhash64(w).alias("words"), w.alias("each")))).where("words = asked").drop("words").dropDuplicates(["asked"]), "line-words")
        # Long lines need more bits than the index has.  The pairs that remain are few and mostly alike.
        bits = known.select("asked", "first", F.size("each").alias("n"), parities(F.col("each")).alias("bits"))
        if known.count() <= SMALL // 2:
            bits = F.broadcast(bits)
        side = lambda s: bits.select(F.col("asked").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("first", "n", "bits")])
        total = F.col("a_n") + F.col("b_n")
        least = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        pair = lambda early, late: F.struct(F.col(early).alias("early"), F.col(late).alias("late"))
        near = stored(
            pairs.join(side("a"), "a").join(side("b"), "b")
            .where(least <= total - 2 * F.ceil(total * similarity / (1 + similarity) - 1e-9))
            .select(F.when(F.col("a_first") < F.col("b_first"), pair("a", "b")).otherwise(pair("b", "a")).alias("pair"), least.alias("least"))
            .select("pair.*", "least"), "near-pairs")

        def alike(some: DataFrame) -> DataFrame:
            own = lambda s: known.select(F.col("asked").alias(s), F.col("each").alias(f"{s}_each"))
            both = F.size(F.array_intersect("early_each", "late_each"))
            return some.join(own("early"), "early").join(own("late"), "late").where(
                both >= similarity * (F.size("early_each") + F.size("late_each") - both) - 1e-9).select(F.col("late").alias("words")).distinct()

        # The likeliest partner of a line settles most lines; all partners of the others are compared.
        likely = near.groupBy("late").agg(F.min(F.struct("least", "early")).alias("one")).select("late", "one.early")
        done = stored(alike(likely), "line-matches")
        return done.unionByName(alike(near.select("early", "late").join(done, F.col("late") == F.col("words"), "left_anti")))

    # One match is enough to remove a line.  Where very many lines share two words, a few early ones settle most of
    # the near copies; only the others are compared with all lines that have both.
    crowded = stored(doubles(long, "first").join(crowds, "word", "left_semi"), "crowded-lines")
    few = crowded.groupBy("word", F.pmod("words", F.lit(EARLY)).alias("class")).agg(
        F.min(F.struct("first", "words", "n", "at", "odd")).alias("one")).select("word", "one.*")
    soon = stored(matched(candidates(few, crowded, "first")), "line-matches")
    # Both sides of a pass are the same rows, which are shuffled once.
    rest = lambda i: [rows.where(F.pmod("word", F.lit(PASSES)) == i).join(others, "word", "left_anti")
                      for rows, others in ((heads(long), many), (doubles(long), crowds))]
    passes = [functools.reduce(DataFrame.unionByName, rest(i)).repartition("word") for i in range(PASSES)]
    late = soon.unionByName(matched(
        *[candidates(one, one, "words") for one in passes],
        candidates(crowded, crowded.join(soon, "words", "left_anti"), "first"))).distinct()
    repeated = firsts.join(late.withColumn("late", F.lit(True)), "words", "left").select("words", "first", "late")
    judged = marked.drop("odd", "rarest").join(repeated, "words", "left").withColumn(
        "gone", F.coalesce(F.col("late") | (place != F.col("first")), F.lit(False)) & (F.col("n") > 0))
    return judged.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.array_sort(F.collect_set(F.when(F.col("gone"), F.col("line_no")))).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents without the lines that `find_repeated_lines` finds; columns and rows stay."""
    gone, gone_id = free_names(docs, "gone", "gone_id")
    found = find_repeated_lines(docs, similarity).where(F.size("removed_lines") > 0).select(
        F.col("doc_id").alias(gone_id), F.col("removed_lines").alias(gone))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(gone_id)), "left")
    return own_columns(joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest)), docs.columns)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line of the corpus."""
    return find_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "removed_lines")
