"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is 64 majority votes over the hashes of a text's word shingles.  If 64 bits are cut
into b blocks and two fingerprints differ in at most k bits, at least b - k blocks are equal.
So fingerprints are grouped by every choice of b - k blocks, and only groups are compared.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import documents, free_names, own_columns, stored
from skyloom.llm.components import components

SLAB = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(size)), strict=False))
    votes, n = np.zeros(64, np.int64), len(parts) - size + 1
    while slab := b"".join(map(xxhash.xxh64_digest, itertools.islice(shingles, SLAB), itertools.repeat(42))):
        bits = np.unpackbits(np.frombuffer(slab, np.uint8).reshape(-1, 8), axis=1)
        votes += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, bits): the fingerprint of each document; text_key tells texts apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bits, pa.int64())], ["doc_id", "text_key", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, bits long")


def block_masks(n: int, distance: int) -> list[int]:
    """Masks of the blocks that must be equal, for `n` fingerprints.

    More blocks make more masks but smaller groups; the count is the least at which random
    fingerprints rarely share a group.  Every choice finds every close pair.
    """
    blocks = distance + 1
    while (64 * (blocks - distance)) // blocks < math.log2(n + 2) + 1 and blocks < distance + 8:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tree(group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of a group's fingerprints that can reach each other, one for each found."""
    rest, front = group[1:], [group[:1]]
    while front or rest.size:
        if not front:
            front, rest = [rest[:1]], rest[1:]
        near = front.pop()
        for one in near:
            if not rest.size:
                return
            close = np.bitwise_count(rest ^ one) <= distance
            if close.any():
                found, rest = rest[close], rest[~close]
                yield np.full(found.size, one), found
                front.append(found)


def _group_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compares rows (mask, key, bits), sorted by the first two, within equal (mask, key)."""
    def links(mask: np.ndarray, key: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, mask.size])
        pairs = starts[sizes == 2]
        close = np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= distance
        yield bits[pairs][close], bits[pairs + 1][close]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            yield from _tree(bits[start:start + size], distance)

    def out(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while some := list(itertools.islice(found, 4096)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[i] for x in some]).view(np.int64)) for i in (0, 1)], ["a", "b"])

    held: list[list[np.ndarray]] = []  # the group that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        cols[2] = cols[2].view(np.uint64)
        differs = np.flatnonzero((cols[0] != cols[0][-1]) | (cols[1] != cols[1][-1]))
        same = held and held[0][0][0] == cols[0][-1] and held[0][1][0] == cols[1][-1]
        cut = differs[-1] + 1 if differs.size else 0
        if cut or not same:
            done = [*held, [c[:cut] for c in cols]]
            held = []
            yield from out(links(*(np.concatenate([d[i] for d in done]) for i in range(3))))
        held.append([c[cut:] for c in cols])
    if held:
        yield from out(links(*(np.concatenate([d[i] for d in held]) for i in range(3))))


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most `distance` bits.

    Returns a row for each document: doc_id, text_key (hash of the text), bits (fingerprint),
    component_id (smallest doc_id of the group) and keeps (true for the one text that stands
    for its group).  A null or empty text has fingerprint 0 and is linked like any other; a null
    doc_id comes after all others; rows that repeat are each returned; columns beside doc_id and
    text are not read.
    """
    marks = stored(fingerprints(docs, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    texts = stored(marks.groupBy("bits").agg(first), "fingerprint-firsts")
    masks = block_masks(texts.count(), distance)
    spread = texts.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("mask", "key"))
    links = (
        spread.select("mask", "key", "bits").repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(lambda batches: _group_links(batches, distance), "a long, b long"))
    roots = components(links)
    grouped = texts.join(roots, texts["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    chosen = grouped.groupBy("root").agg(F.min("first").alias("chosen"))
    member = grouped.join(chosen, "root").select("bits", "chosen")
    return marks.join(member, "bits").select(
        "doc_id", "text_key", "bits", F.col("chosen.doc_id").alias("component_id"),
        (F.col("chosen.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("chosen.text_key") == F.col("text_key")))
        .alias("keeps"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Keeps one document of each group that `simhash_groups` finds, with all its columns.

    Of rows that repeat one doc_id and text, one stays.  An empty table stays empty.
    """
    named, text_key = free_names(docs, "named", "text_key")
    own = {named: F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), text_key: F.xxhash64("text")}
    kept = simhash_groups(docs, words, distance).where("keeps").select(
        own[named].alias(named), F.col("text_key").alias(text_key)).distinct()
    return own_columns(
        docs.withColumns(own).join(kept, [named, text_key], "left_semi").dropDuplicates([named, text_key]), docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document, from 4-word shingles and 4 bits."""
    groups = simhash_groups(documents(spark, folder), words=4, distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
