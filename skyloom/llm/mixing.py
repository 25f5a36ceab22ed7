"""Mixing sources to target weights.

The documents of a source are dealt into blocks by a hash, so a run of blocks is a random draw.  A
source's target buys whole passes over its blocks and then part of one pass.  A tree splits the
number of blocks that each source gives over the output shards: at each fork a multivariate
hypergeometric draw decides how many blocks of each source go left.  Each shard then takes blocks
that no other has, and puts their documents in random order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import WORD, documents, free_names, own_columns, stored

PLACES = 1 << 32
#: A cut through a source is refined until no more than this many places remain, then settled exactly.
FINE = 512


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(seed: int) -> Column:
    """Where a document stands among those of its source: a hash of doc_id from 0 to 2^32 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32)


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Shares `share` times all sizes out by weight; no target exceeds `most` times its size.

    What a full source cannot take goes to the others by weight.  If all are full, the rest is not used.
    """
    found, left = [0.0] * len(sizes), share * sum(sizes)
    rest = [i for i in range(len(sizes)) if sizes[i] > 0]
    while rest:
        unit = left / sum(weights[i] for i in rest)
        full = [i for i in rest if unit * weights[i] > most * sizes[i]]
        for i in full or rest:
            found[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        rest = [i for i in rest if i not in set(full)] if full else []
    return found


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Splits each source's blocks over the shards: a row for each shard, whose columns sum to `quotas`."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


def _cuts(sizes: DataFrame, wanted: dict[str | None, int], spark: SparkSession) -> dict[str | None, tuple[int, list[int]]]:
    """For each source, the place below which documents sum to the words wanted, and single places beyond it.

    Looks at 256 ranges of places at a time, and then only at the range in which the cut lies.
    """
    spans = {s: (0, PLACES, n) for s, n in wanted.items()}
    found: dict[str | None, tuple[int, list[int]]] = {}
    while spans:
        table = spark.createDataFrame(
            [(s, lo, max(1, (hi - lo) // 256), hi) for s, (lo, hi, _) in spans.items()], "source string, lo long, step long, hi long")
        inside = sizes.join(table.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).where(
            "place >= lo and place < hi")
        rows = inside.groupBy("source", F.expr("(place - lo) div step").alias("cell")).agg(
            F.sum("size").alias("words"), F.count_distinct("place").alias("places")).collect()
        cells: dict[str | None, list] = {s: [] for s in spans}
        for r in rows:
            cells[r.source].append((r.cell, r.words, r.places))
        fine = {}
        for s, (lo, hi, left) in spans.items():
            step = max(1, (hi - lo) // 256)
            if step == 1 or sum(places for _, _, places in cells[s]) <= FINE:
                fine[s] = (lo, hi, left)
                continue
            for cell, words, _ in sorted(cells[s]):
                if words > left:
                    at = lo + cell * step
                    spans[s] = (at, min(hi, at + step), left)
                    break
                left -= words
            else:
                found[s] = (hi, [])
        spans = {s: x for s, x in spans.items() if s not in found and s not in fine}
        if fine:
            table = spark.createDataFrame([(s, lo, hi) for s, (lo, hi, _) in fine.items()], "own string, lo long, hi long")
            rows = sizes.join(table, F.col("source").eqNullSafe(F.col("own"))).where("place >= lo and place < hi").groupBy(
                "source", "place").agg(F.sum("size").alias("words")).collect()
            for s, (lo, _, left) in fine.items():
                extra = []
                for r in sorted((r for r in rows if r.source == s), key=lambda r: (-r.words, r.place)):
                    if 0 < r.words <= left:
                        extra.append(r.place)
                        left -= r.words
                found[s] = (lo, extra)
    return found


def mix_plan(
    sizes: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, shards: int = 64, blocks: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """What each source gives to the mix, from rows (source, size, place).

    Sources in order of code points, null last, take the weights in turn and again.  One row for
    each source: source_size, target, blocks, passes (whole passes over the source), cut and extra
    (places of a last, partial pass), and shards (the shard of each block drawn, pass by pass).
    """
    spark = sizes.sparkSession
    totals = sorted(
        sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    all_words = sum(r.size for r in totals)
    aims = targets([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    passes = [int(t // r.size) if r.size else 0 for r, t in zip(totals, aims, strict=True)]
    cuts = _cuts(sizes, {r.source: round(t - n * r.size) for r, t, n in zip(totals, aims, passes, strict=True)
                         if round(t - n * r.size) > 0}, spark)
    parts = [max(1, round(blocks * r.size / max(1, all_words))) for r in totals]
    quotas = []
    for r, n, b in zip(totals, passes, parts, strict=True):
        cut, extra = cuts.get(r.source, (0, []))
        end = max([cut, *(p + 1 for p in extra)])
        quotas.append(n * b + (((end - 1) * b) // PLACES + 1 if end else 0))
    rng = np.random.default_rng(seed)
    split = split_quotas(np.array(quotas, np.int64), shards, rng) if quotas else np.zeros((shards, 0), np.int64)
    rows = []
    for i, (r, t) in enumerate(zip(totals, aims, strict=True)):
        cut, extra = cuts.get(r.source, (0, []))
        drawn = rng.permutation(np.repeat(np.arange(shards), split[:, i])).tolist()
        rows.append((r.source, r.size, float(t), parts[i], passes[i], cut, extra, drawn))
    return spark.createDataFrame(rows, "source string, source_size long, target double, blocks long, passes int, cut long, "
                                       "extra array<long>, drawn array<int>")


def allot(docs: DataFrame, plan: DataFrame, into: str, seed: int = 7) -> DataFrame:
    """Adds to each document the struct `into`: its source's source_size and target, and mix_shards, a shard for
    each copy taken.

    The plan has a row for each source, so it is sent to the documents, which stay where they are.
    """
    own, facts, at = free_names(docs, "own_source", "source_plan", "place")
    plan = plan.select(F.col("source").alias(own), F.struct("*").alias(facts))
    of = lambda name: F.col(facts)[name]
    block = (F.col(at) * of("blocks") / F.lit(PLACES)).cast("long")
    copies = of("passes") + ((F.col(at) < of("cut")) | F.array_contains(of("extra"), F.col(at))).cast("int")
    shards = F.transform(F.sequence(F.lit(1), copies), lambda i: F.get(of("drawn"), ((i - 1) * of("blocks") + block).cast("int")))
    taken = F.struct(of("source_size").alias("source_size"), of("target").alias("target"),
                     F.when(copies > 0, shards).otherwise(F.array().cast("array<int>")).alias("mix_shards"))
    joined = docs.withColumn(at, place(seed)).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col(own)))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], taken.alias(into))


def sized(docs: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, place) of every document, stored."""
    return stored(docs.select("doc_id", F.col("source").cast("string"), word_count().alias("size"), place(seed).alias("place")),
                  "document-words")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                shards: int = 64) -> DataFrame:
    """The mixed corpus: documents as often as the mix takes them, one shard after another in random order.

    Same columns as `docs`.  Documents without words take no part of a target; they come once for
    each pass over their source.  A null source is a source of its own; a null text has no words;
    rows that share a doc_id are taken together; an empty table stays empty.  Reruns agree.
    """
    plan = mix_plan(sized(docs), weights, share, most, shards)
    mix, shard, order = free_names(docs, "mix", "mix_shard", "mix_order")
    copies = F.transform(F.col(mix)["mix_shards"], lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    rows = allot(docs, plan, mix).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(copies).alias(shard))
    mixed = rows.withColumn(order, F.xxhash64(F.lit(1), "doc_id", f"{shard}.i")).repartition(shards, F.col(f"{shard}.s"))
    return own_columns(mixed.sortWithinPartitions(f"{shard}.s", order), docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document, sources weighing 3, 1, 2 in turn."""
    rows = sized(documents(spark, folder))
    plan = mix_plan(rows, weights=(3, 1, 2), share=1.5, most=2.0)
    return allot(rows, plan, "mix").select("doc_id", "size", "mix.*").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"), "mix_shards")
