"""Toxicity scores from a bidirectional recurrent network over words and their characters.

A text is cut into overlapping windows of words.  Each word enters as a vector: how much more often
toxic than other training texts hold the word itself, and its character n-grams.  Gated recurrent
units read a window in both directions, an attention layer pools their states, and the window gets a
probability.  A logistic layer turns the windows of a whole text into its score.  Everything is
trained in numpy on a bounded sample of labelled texts; scoring runs where the texts are.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyloom.llm.common import documents, free_names, own_columns

WINDOW, STRIDE, HIDDEN, INPUTS = 40, 32, 8, 4
SLOTS = 1 << 18
GRAMS = (4, 5, 6)
#: Words whose vectors a task remembers; characters and windows that it works on at once.
REMEMBERED, AT_ONCE, BATCH = 1_000_000, 1_000_000, 1024


def _hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words, slots of all their character n-grams, and where each word's n-grams begin."""
    own = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint32, len(words)) % SLOTS
    joined = np.frombuffer(" ".join(words).join("  ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    number = np.cumsum(joined == 32) - 1
    slots, at = [], []
    for n in GRAMS:
        if joined.size < n:
            continue
        h = np.zeros(joined.size - n + 1, np.uint64)
        for i in range(n):
            h = h * np.uint64(1_000_003) + joined[i:joined.size - n + 1 + i]
        inside = number[n - 2:joined.size - 1] == number[:joined.size - n + 1]  # at most the last one is a space
        h ^= h >> np.uint64(29)
        slots.append((h[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64))
        at.append(number[:inside.size][inside])
    slots, at = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (slots, at))
    order = np.argsort(at, kind="stable")
    return own.astype(np.int64), slots[order], np.searchsorted(at[order], np.arange(len(words) + 1))


def _vectors(words: list[str], word_odds: np.ndarray, gram_odds: np.ndarray) -> np.ndarray:
    """Input vectors: the word's odds; the highest, lowest and mean odds of its n-grams."""
    own, grams, begins = _hashes(words)
    out = np.zeros((len(words), INPUTS), np.float32)
    out[:, 0] = word_odds[own]
    some = begins[1:] > begins[:-1]
    if some.any():
        odds, first = gram_odds[grams], begins[:-1][some]
        out[some, 1] = np.maximum.reduceat(odds, first)
        out[some, 2] = np.minimum.reduceat(odds, first)
        out[some, 3] = np.add.reduceat(odds, first) / (begins[1:] - begins[:-1])[some]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Gated recurrent units in both directions, attention pooling and a logistic output."""

    def __init__(self, rng: np.random.Generator):
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (
            ("W", draw(INPUTS, 3 * HIDDEN)), ("U", draw(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)))}
        self.p |= {"A": draw(2 * HIDDEN, HIDDEN), "a": draw(HIDDEN), "o": draw(2 * HIDDEN), "z": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, real: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        w, u, c = self.p[f"W{d}"], self.p[f"U{d}"], self.p[f"c{d}"]
        steps, rows = x.shape[:2]
        given, h = x @ w + c, np.zeros((rows, HIDDEN), np.float32)
        states = np.empty((steps, rows, HIDDEN), np.float32)
        for t in range(steps) if d == "f" else reversed(range(steps)):
            carried = h @ u
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            new, reset = gates[:, :HIDDEN] * real[t], gates[:, HIDDEN:]
            guess = np.tanh(given[t, :, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, gates, new, reset, guess, carried))
            h = h + new * (guess - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window; x is (step, window, input), real is 1 where a window has a word."""
        kept = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, real, d, kept[d]) for d in "fb"], axis=2)
        mixed = np.tanh(states @ self.p["A"])
        weight = np.exp(np.clip(mixed @ self.p["a"], -20, 20)) * real[:, :, 0]
        weight /= weight.sum(0) + 1e-9
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= kept | {"states": states, "mixed": mixed, "weight": weight, "pooled": pooled}
        return pooled @ self.p["o"] + self.p["z"]

    def gradients(self, x: np.ndarray, real: np.ndarray, k: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients for `error`, the loss's slope in each window's logit."""
        p, h2 = self.p, 2 * HIDDEN
        g = {"o": k["pooled"].T @ error, "z": error.sum(keepdims=True)}
        pooled = error[:, None] * p["o"]
        states = k["weight"][:, :, None] * pooled
        score = k["weight"] * (np.einsum("tnh,nh->tn", k["states"], pooled) - (k["pooled"] * pooled).sum(1))
        g["a"] = np.einsum("tn,tnh->h", score, k["mixed"])
        inner = score[:, :, None] * p["a"] * (1 - k["mixed"] ** 2)
        g["A"] = np.einsum("tnh,tnk->hk", k["states"], inner)
        states = states + inner @ p["A"].T
        for i, d in enumerate("fb"):
            u, back = p[f"U{d}"], np.zeros((x.shape[1], HIDDEN), np.float32)
            g |= {f"{n}{d}": np.zeros_like(p[f"{n}{d}"]) for n in "WUc"}
            for t, before, gates, new, reset, guess, carried in reversed(k[d]):
                back = back + states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                in_guess = back * new * (1 - guess ** 2)
                slope = np.concatenate([back * (guess - before) * real[t], in_guess * carried[:, h2:]], 1) * gates * (1 - gates)
                through = np.concatenate([slope, in_guess * reset], 1)
                given = np.concatenate([slope, in_guess], 1)
                g[f"W{d}"] += x[t].T @ given
                g[f"U{d}"] += before.T @ through
                g[f"c{d}"] += given.sum(0)
                back = back * (1 - new) + through @ u.T
        return g


def _adam(p: dict, g: dict, m: dict, rate: float, step: int) -> None:
    for k, v in g.items():
        one, two = m.setdefault(k, (np.zeros_like(p[k]), np.zeros_like(p[k])))
        one, two = 0.9 * one + 0.1 * v, 0.99 * two + 0.01 * v * v
        m[k] = (one, two)
        p[k] -= (rate * one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts that stand one after another: start, length and text of every window."""
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(lengths.size), count)
    nth = np.arange(text.size) - np.repeat(np.cumsum(count) - count, count)
    return (np.cumsum(lengths) - lengths)[text] + nth * STRIDE, np.minimum(WINDOW, lengths[text] - nth * STRIDE), text


def _steps(vectors: np.ndarray, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = np.arange(WINDOW)[:, None]
    real = step < length
    return vectors[ids[np.where(real, start + step, 0)]] * real[:, :, None], real[:, :, None].astype(np.float32)


def _summary(logits: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """What a text's windows say together: mean and highest probability, mean logit, and how many there are."""
    out = np.zeros((texts, 5), np.float32)
    out[:, 4] = 1
    if text.size:
        chance, first = _sigmoid(logits), np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        n, own = np.diff(np.r_[first, text.size]), text[first]
        out[own, 0] = np.add.reduceat(chance, first) / n
        out[own, 1] = np.maximum.reduceat(chance, first)
        out[own, 2] = np.add.reduceat(np.clip(logits, -8, 8), first) / n / 4
        out[own, 3] = np.log(n) / 4
    return out


@dataclass
class ToxicityModel:
    word_odds: np.ndarray
    gram_odds: np.ndarray
    network: Network
    last: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability, from 0 to 1, that each text is toxic; texts without words get that of no evidence."""
        out, known, table, some, size = [], {}, np.zeros((0, INPUTS), np.float32), [], 0

        def done() -> np.ndarray:
            nonlocal table
            if len(known) > REMEMBERED:
                known.clear()
                table = np.zeros((0, INPUTS), np.float32)
            new = [w for w in set().union(*some) if w not in known]
            if new:
                table = np.concatenate([table, _vectors(new, self.word_odds, self.gram_odds)])
                known.update(zip(new, range(len(known), len(table)), strict=True))
            ids = np.fromiter(map(known.__getitem__, itertools.chain.from_iterable(some)), np.int64)
            start, length, text = _windows(np.array([len(words) for words in some], np.int64))
            logits = [self.network.forward(*_steps(table, ids, start[i:i + BATCH], length[i:i + BATCH]))
                      for i in range(0, start.size, BATCH)]
            return _sigmoid(_summary(np.concatenate(logits or [np.zeros(0)]), text, len(some)) @ self.last)

        for text in texts:
            some.append((text or "").lower().split())
            size += len(text or "")
            if size > AT_ONCE:
                out.append(done())
                some, size = [], 0
        if some:
            out.append(done())
        return np.concatenate(out or [np.zeros(0)])


def train(texts: list[str | None], toxic: list[int], epochs: int = 5, most_windows: int = 8, seed: int = 3) -> ToxicityModel:
    """Fits the network; a text's windows share its label, and at most `most_windows` of each train it.

    The odds that a training text's words enter with are counted without its own fifth of the texts.
    """
    rng, labels = np.random.default_rng(seed), np.array(toxic, np.float32)
    split = [(t or "").lower().split() for t in texts]
    fold = rng.integers(0, 5, len(split))
    counts = np.zeros((5, 2, 2, SLOTS), np.float32)  # fold, label, words or n-grams
    hashed = []
    for f, y, words in zip(fold, labels.astype(int), split, strict=True):
        types, seen = np.unique(np.array(words, dtype=object), return_counts=True) if words else (np.zeros(0, object), np.zeros(0))
        own, grams, begins = _hashes(list(types))
        hashed.append(list(types))
        for kind, slots, n in ((0, own, seen), (1, grams, np.repeat(seen, np.diff(begins)))):
            times = np.bincount(slots, n, SLOTS) if slots.size > 20_000 else None
            if times is None and slots.size:
                only, back = np.unique(slots, return_inverse=True)
                counts[f, y, kind, only] += np.log1p(np.bincount(back, n))
            elif times is not None:
                counts[f, y, kind] += np.log1p(times)

    def odds(c: np.ndarray) -> np.ndarray:
        rate = np.log((c + 0.5) / (c.sum(-1, keepdims=True) + 1))
        return np.clip(rate[1] - rate[0], -4, 4).astype(np.float32)

    total, network = counts.sum(0), Network(rng)
    chosen, summaries = [], np.zeros((len(split), 5), np.float32)
    by_fold = []
    for f in range(5):
        own = np.flatnonzero(fold == f)
        rest = total - counts[f]
        word_odds, gram_odds = odds(rest[:, 0]), odds(rest[:, 1])
        types = sorted(set().union(*(hashed[i] for i in own))) if own.size else []
        index = dict(zip(types, range(len(types)), strict=True))
        vectors = _vectors(types, word_odds, gram_odds) if types else np.zeros((1, INPUTS), np.float32)
        ids = np.fromiter((index[w] for i in own for w in split[i]), np.int64)
        start, length, text = _windows(np.array([len(split[i]) for i in own], np.int64))
        by_fold.append((own, vectors, ids, start, length, text))
        pick = rng.permutation(start.size)
        nth = np.zeros(start.size, int)
        order = pick[np.argsort(text[pick], kind="stable")]
        nth[order] = np.arange(start.size) - np.searchsorted(text[order], text[order])
        keep = nth < most_windows
        x, real = _steps(vectors, ids, start[keep], length[keep])
        per_text = np.minimum(np.bincount(text, minlength=own.size), most_windows)
        chosen.append((x, real, labels[own][text[keep]], 1 / np.sqrt(per_text[text[keep]])))
    x, real = (np.concatenate([c[i] for c in chosen], axis=1) for i in (0, 1))
    y, weight = (np.concatenate([c[i] for c in chosen]) for i in (2, 3))
    share = (weight * y).sum() / max(1e-9, weight.sum())
    weight = (weight * np.where(y == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))).astype(np.float32)
    memory: dict = {}
    size, step = 256, 0
    epochs = max(epochs, -(-250 * size // max(1, y.size)))  # few texts are read more often
    for epoch in range(epochs if y.size else 0):
        order = rng.permutation(y.size)
        for i in range(0, y.size, size):
            own, kept, step = order[i:i + size], {}, step + 1
            logits = network.forward(x[:, own], real[:, own], kept)
            error = ((_sigmoid(logits) - y[own]) * weight[own] / weight[own].sum()).astype(np.float32)
            _adam(network.p, network.gradients(x[:, own], real[:, own], kept, error), memory, 0.01 * (1 - epoch / epochs) + 0.001, step)
    for own, vectors, ids, start, length, text in by_fold:
        logits = [network.forward(*_steps(vectors, ids, start[i:i + BATCH], length[i:i + BATCH])) for i in range(0, start.size, BATCH)]
        summaries[own] = _summary(np.concatenate(logits or [np.zeros(0)]), text, own.size)
    last = np.zeros(5, np.float64)
    for _ in range(30):  # Newton steps for the logistic layer over whole texts
        chance = _sigmoid(summaries @ last)
        slope = summaries.T @ (chance - labels) + 0.1 * last
        bend = (summaries * (chance * (1 - chance))[:, None]).T @ summaries + 0.1 * np.eye(5)
        last -= np.linalg.solve(bend, slope)
    return ToxicityModel(odds(total[:, 0]), odds(total[:, 1]), network, last)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of documents whose labels are kept for tests."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, texts: int = 3000, seed: int = 3) -> ToxicityModel:
    """Trains on up to `texts` labelled documents that are not held out, a third of them toxic if there are enough.

    The bound keeps the driver's memory constant; which documents are drawn depends on doc_id alone.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64(F.lit(seed), "doc_id")
    drawn = known.where("toxic = 1").orderBy(order, "doc_id").limit(texts // 3).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(texts - texts // 3))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    return train(rows.text.tolist(), rows.toxic.tolist(), seed=seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds `toxicity` (0 to 1) to every document, from all overlapping windows of its whole text.

    A null or empty text gets the score of a text without evidence.  Rows and other columns stay as
    they are, but for a column that already has the name toxicity: it is replaced.
    """
    docs = docs.drop("toxicity")
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(sent.value.score(batch.column(at).to_pylist()).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """Keeps the documents whose toxicity is below `limit`."""
    (score,) = free_names(docs, "toxicity")
    scored = score_toxicity(docs.withColumnRenamed("toxicity", score) if score != "toxicity" else docs, model)
    return own_columns(scored.where(F.col("toxicity") < limit), [c for c in scored.columns if c != "toxicity"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; it counts as toxic from 0.7."""
    docs = documents(spark, folder)
    model = train_on(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
