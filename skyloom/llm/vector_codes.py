"""Compresses vectors to one byte for each of a few parts, by codebooks trained on the vectors.

A part's code is its nearest codebook entry.  The search sorts entries by the sum of their components: if two
vectors of d components have sums s apart, their squared distance is at least s^2 / d.  So it starts at the part's
own sum and goes outward until that bound is above the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import stored
from skyloom.llm.vectors import whole_vectors
from skyloom.operators.joins import director_join

#: Parts with close sums that are searched together, and entries that they are compared with at a time.
TILE, STEP = 256, 16


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one of equally near ones, and the squared distance.

    Exact for whole numbers below 2^18 in size.
    """
    width = parts.shape[1]
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    sums, entries = book.sum(axis=1)[by_sum], book[by_sum].astype(float)
    squares = (entries ** 2).sum(axis=1)
    own = parts.sum(axis=1)
    code, best = np.full(len(parts), len(book)), np.full(len(parts), np.inf)
    order = np.argsort(own, kind="stable")
    for start in range(0, len(parts), TILE):
        rows = order[start:start + TILE]
        below = above = int(np.searchsorted(sums, own[rows[len(rows) // 2]]))
        while len(rows):
            # Whichever unseen side is nearer to the middle of the tile goes first.
            middle = own[rows[len(rows) // 2]]
            down = above == len(sums) or (below > 0 and middle - sums[below - 1] <= sums[above] - middle)
            take = slice(max(0, below - STEP), below) if down else slice(above, above + STEP)
            below, above = (take.start, above) if down else (below, min(len(sums), take.stop))
            x = parts[rows].astype(float)
            far = (x ** 2).sum(axis=1)[:, None] - 2 * x @ entries[take].T + squares[take]
            least = far.min(axis=1)
            index = np.where(far == least[:, None], by_sum[take], len(book)).min(axis=1)
            better = (least < best[rows]) | ((least == best[rows]) & (index < code[rows]))
            best[rows[better]], code[rows[better]] = least[better], index[better]
            # Unseen entries are no nearer than the next sum on either side allows.
            open_below = (np.maximum(own[rows] - sums[below - 1], 0) ** 2 <= best[rows] * width) if below else False
            open_above = (np.maximum(sums[above] - own[rows], 0) ** 2 <= best[rows] * width) if above < len(sums) else False
            rows = rows[open_below | open_above] if below or above < len(sums) else rows[:0]
    return code, best.astype(np.int64)


def split(x: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts of all vectors, equal in width or, where that can't be, the first ones wider by one."""
    return np.array_split(x, parts, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def train_codebooks(vectors: DataFrame, key: str, length: int, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """A codebook for each part: the first vectors by key, moved `rounds` times to the floored mean of their parts.

    Vectors with one key are taken in the order of their entries, and those without a key last.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), "x").limit(entries).collect()
    books = split(np.array([r.x for r in first], np.int64), parts)
    for _ in range(rounds):
        known = books

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = [np.zeros(len(b), np.int64) for b in known]
            sums = [np.zeros_like(b) for b in known]
            for batch in batches:
                for i, x in enumerate(split(_matrix(batch.column(0)), parts)):
                    code, _ = nearest_entries(x, known[i])
                    counts[i] += np.bincount(code, minlength=len(known[i]))
                    np.add.at(sums[i], code, x)
            used = [(i, c) for i, n in enumerate(counts) for c in np.flatnonzero(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in used], pa.int32()), pa.array([c for _, c in used], pa.int32()),
                 pa.array([counts[i][c] for i, c in used], pa.int64()), pa.array([sums[i][c] for i, c in used], pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

        width = max(b.shape[1] for b in books)
        totals = vectors.select("x").mapInArrow(tally, "part int, entry int, n long, sums array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(j))) for j in range(width)]).alias("sums")).collect()
        books = [b.copy() for b in books]
        for r in totals:
            books[r.part][r.entry] = [s // r.n for s in r.sums[:books[r.part].shape[1]]]
    return books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, written as decimals between commas."""
    return hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()


def compress_vectors(df: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     key: str = "vec_id", column: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """(key, kept columns, code, error) of each usable vector, and the codebooks.

    Entries count as floor(scale * entry); `vectors.whole_vectors` says which rows are left out.  `code` has two hex
    digits for each part (so at most 256 entries), `error` is the squared distance to the coded vector.  With fewer
    vectors than entries the codebooks are shorter; an empty table gives no rows and no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits can name 1 to 256 entries")
    vectors, length = whole_vectors(df, scale, key=key, column=column, keep=keep)
    books = train_codebooks(vectors, key, length, parts, entries, rounds) if length else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            error, codes = np.zeros(len(batch), np.int64), np.empty((len(batch), parts), np.uint8)
            for i, x in enumerate(split(_matrix(batch.column(len(batch.schema) - 1)), parts)):
                codes[:, i], far = nearest_entries(x, books[i])
                error += far
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                [*batch.schema.names[:-1], "code", "error"])

    rows = vectors.select(key, *keep, "x")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{kinds}, code string, error long"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all usable embeddings, with the error of each vector and of all vectors of its label."""
    codes, books = compress_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), keep=("label",))
    # In a struct, a missing label equals another.
    codes = stored(codes, "vector-codes").select("*", F.struct("label").alias("own_label"))
    labels = codes.groupBy("own_label").agg(F.sum("error").alias("label_error"))
    return director_join(codes, labels, "own_label").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
