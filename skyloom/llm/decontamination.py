"""Finds benchmark items in documents, also where words were changed, added or left out.

A random walk reads a window of words: at each step a random bit of the step and the current word
says whether to go on to the next word or stay.  Two windows a few edits apart get back into step, so
the words that both show are mostly the same: edit distance has become Hamming distance.  Windows that
agree with an item at a few random steps are candidates; repeated often enough, this misses few.  An
exact edit distance then decides.  Long items are looked for by their pieces: one piece at least has no
more than its share of the edits.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import documents
from skyloom.llm.licenses import words_of

#: Steps compared at once, items searched for at once, and characters that a task works on at once.
SAMPLED, ITEMS, AT_ONCE = 3, 5_000, 1_000_000
#: Words of a piece at most, and walks after which a recall counts as out of reach.
PIECE, MOST_WALKS = 60, 500
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, kana, Chinese), or their punctuation.
SPACELESS = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff])|[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")

#: Bytes that no such letter starts with; a text of these only is left as it is.
OTHERS = bytes(b for b in range(256) if b < 0xE0 or b == 0xE2)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text; in scripts without spaces, each letter counts as one."""
    if text and not text.isascii() and text.encode("utf-8", "replace").translate(None, OTHERS):
        text = SPACELESS.sub(r" \1 ", text)
    return words_of(text)


def edit_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(distance, start, end) of the part of `text` that takes the fewest word edits to become `item`."""
    row = [(0, j) for j in range(len(text) + 1)]
    words = text.tolist()
    for i, word in enumerate(item.tolist(), 1):
        left, new = (i, 0), [(i, 0)]
        for j, other in enumerate(words):
            up, over = row[j + 1], row[j]
            left = min((over[0] + (word != other), over[1]), (up[0] + 1, up[1]), (left[0] + 1, left[1]))
            new.append(left)
        row = new
    distance, negative, end = min((d, -start, j) for j, (d, start) in enumerate(row))
    return distance, -negative, end


def match_near(words: np.ndarray, line: np.ndarray, at: int, edits: int, begin: int, end: int) -> tuple[int, int, int] | None:
    """(distance, start, words) of the best match near `at` in the text from `begin` to `end`, if `edits` are enough.

    What lies before and after the text is padding, and a missing word costs as much as a padded one.
    """
    low, high = max(begin, at - 2 * edits), min(end, at + len(words) + 2 * edits)
    if np.isin(words, line[low:high]).sum() < len(words) - edits:
        return None
    distance, start, stop = edit_match(words, line[low:high])
    return (distance, low + start, stop - start) if distance <= edits else None


class Group:
    """Pieces of about one length, each with its item's number and its place there, and the keys of their walks."""

    def __init__(self, items: list[tuple[np.ndarray, int, int]], words: int, distance: float, recall: float, rng: np.random.Generator):
        self.items, self.size = items, min(len(x) for x, *_ in items)
        self.edits = [int(distance * len(x)) for x, *_ in items]
        self.steps, self.walks, self.words = max(SAMPLED, int(1.6 * self.size)), [], words
        self.own = np.zeros(words + 1, bool)
        self.own[np.concatenate([x for x, *_ in items])] = True
        trial = [x for x, *_ in items[:: -(-len(items) // 60)] for _ in range(4)]
        changed = [self._edit(x, int(distance * len(x)), rng) for x in trial]
        met = np.zeros(len(trial), bool)
        while len(self.walks) < 4 or met.mean() < recall:
            if len(self.walks) == MOST_WALKS:
                raise ValueError(f"{MOST_WALKS} walks find {met.mean():.2f} of the items with edits of {distance}; {recall} are wanted")
            bits = rng.integers(0, 2, (self.steps, words + 1), np.uint8)
            shown = np.sort(rng.choice(self.steps, SAMPLED, replace=False))
            self.walks.append((bits, shown, None))
            met |= self._keys(trial, -1) == self._keys(changed, -1)
        for i, (bits, shown, _) in enumerate(self.walks):
            keys = self._keys([x for x, *_ in items], i)
            order = np.argsort(keys)
            hint = np.zeros(1 << 16, bool)
            hint[keys >> np.uint64(48)] = True
            self.walks[i] = (bits, shown, (keys[order], order, hint))

    def _edit(self, item: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
        x = item.tolist()
        for _ in range(edits):
            at, kind = rng.integers(0, max(1, len(x))), rng.integers(0, 3)
            x[at:at + (kind != 1)] = [] if kind == 2 else [int(rng.integers(0, self.words + 1))]
        return np.array(x, np.int32)

    def _keys(self, texts: list[np.ndarray], walk: int) -> np.ndarray:
        room = self.steps + 1
        line = np.concatenate([np.r_[x[:room], np.zeros(room - len(x[:room]), np.int32)] for x in texts]).astype(np.int32)
        return self.walk(line, np.arange(len(texts)) * room, walk)

    def walk(self, line: np.ndarray, at: np.ndarray, walk: int) -> np.ndarray:
        """Keys of the windows of `line` that start at `at`: the words shown at the sampled steps."""
        bits, shown, _ = self.walks[walk]
        at, key, steps = at.copy(), np.zeros(at.size, np.uint64), set(shown.tolist())
        for step in range(shown[-1] + 1):
            word = line[at]
            if step in steps:
                key = (key + word.astype(np.uint64) + np.uint64(1)) * MIX
                key ^= key >> np.uint64(31)
            at += bits[step][word]
        return key * MIX

    def candidates(self, line: np.ndarray) -> set[tuple[int, int]]:
        """(item, start) of windows that share a key with an item and hold enough of its words."""
        if line.size <= self.size:
            return set()
        # A window can't match if fewer of its words occur in these items than must be equal.
        known = np.concatenate([[0], np.cumsum(self.own[line], dtype=np.int32)])
        at = np.flatnonzero(known[self.size:] - known[:-self.size] >= self.size - max(self.edits))
        at, found = at[line[at] > 0], set()
        for i, (_, _, (keys, order, hint)) in enumerate(self.walks):
            own = self.walk(line, at, i)
            some = np.flatnonzero(hint[own >> np.uint64(48)])
            low, high = np.searchsorted(keys, own[some]), np.searchsorted(keys, own[some], "right")
            for k in np.flatnonzero(high > low):
                found.update((int(n), int(at[some[k]])) for n in order[low[k]:high[k]])
        return found


class BenchmarkIndex:
    """Keys of benchmark items, ready to look for them in documents."""

    def __init__(self, items: list[tuple[int, str]], distance: float, recall: float, shortest: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        split = sorted(((i, w) for i, w in ((i, split_words(t)) for i, t in items) if w), key=lambda x: (len(x[1]), x[0]))
        self.ids = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        coded = [(i, np.array([self.ids[w] for w in words], np.int32)) for i, words in split]
        # Short items by length: their first words, and the items under the bytes of all words.
        self.short: dict[int, tuple[np.ndarray, dict[bytes, list[int]]]] = {}
        for item, x in coded:
            if len(x) < shortest:
                firsts, same = self.short.setdefault(len(x), (np.zeros(len(self.ids) + 1, bool), {}))
                firsts[x[0]] = True
                same.setdefault(x.tobytes(), []).append(item)
        self.items, self.distance, pieces = coded, distance, []
        for number, (_, x) in enumerate(coded):
            if len(x) < shortest:
                continue
            n = -(-len(x) // PIECE)
            cuts = [len(x) * k // n for k in range(n + 1)]
            pieces += [(x[low:high], number, low) for low, high in itertools.pairwise(cuts)]
        pieces.sort(key=lambda x: (len(x[0]), *x[1:]))
        self.groups, first = [], 0
        for n in range(1, len(pieces) + 1):
            if n == len(pieces) or len(pieces[n][0]) > 1.2 * len(pieces[first][0]):
                self.groups.append(Group(pieces[first:n], len(self.ids), distance, recall, rng))
                first = n
        self.room = 2 * max((len(x) for _, x in coded), default=0) + 2

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int, int]]:
        """(text, item, first word, words, distance, item's words) of every item found, at its best place in each text."""
        split = [split_words(t) for t in texts]
        starts = np.cumsum([0, *(len(w) + self.room for w in split)])
        line = np.zeros(starts[-1] + self.room, np.int32)
        ids = np.fromiter(map(self.ids.get, itertools.chain.from_iterable(split), itertools.repeat(0)), np.int32)
        sizes = np.fromiter(map(len, split), np.int64)
        line[np.arange(ids.size) + np.repeat(np.arange(len(split)) * self.room, sizes)] = ids
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for n, (firsts, same) in self.short.items():
            for at in np.flatnonzero(firsts[line]).tolist():
                for item in same.get(line[at:at + n].tobytes(), ()):
                    text = int(np.searchsorted(starts, at, "right")) - 1
                    new = (0, at - int(starts[text]), n, n)
                    best[text, item] = min(new, best.get((text, item), new))
        done: dict[tuple[int, int], list[int]] = {}
        for group in self.groups:
            for n, at in sorted(group.candidates(line)):
                piece, number, offset = group.items[n]
                item, words = self.items[number]
                edits, text = int(self.distance * len(words)), int(np.searchsorted(starts, at, "right")) - 1
                if any(start - 2 * edits <= at - offset <= start + edits for start in done.get((number, text), ())):
                    continue
                begin, end = int(starts[text]), int(starts[text] + sizes[text])
                found = match_near(piece, line, at, group.edits[n], begin, end)
                if found and len(piece) < len(words):
                    found = match_near(words, line, at - offset, edits, begin, end)
                if found:
                    distance, start, size = found
                    done.setdefault((number, text), []).append(start)
                    new = (distance, start - begin, size, len(words))
                    best[text, item] = min(new, best.get((text, item), new))
        return [(text, item, first, n, distance, size) for (text, item), (distance, first, n, size) in sorted(best.items())]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, distance: float = 0.2, recall: float = 0.95, shortest: int = 8,
) -> DataFrame:
    """Documents that hold a benchmark item: one row for each pair, with the item's best place in the document.

    An item counts as found where at most `distance` times its words are changed, added or missing;
    `recall` is the share of items with that many random edits that the search is to find (exact copies
    are always found).  Case and punctuation don't matter.  Items of fewer than `shortest` words
    are found as exact copies only, null ones and those without words not at all; null and empty documents
    hold none.  In scripts without spaces between words, each letter counts as a word.
    Items are a stated query set and are searched for in blocks, each against all documents.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, first_word long, n_words long, distance long, similarity double"
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    blocks, held = [], []
    for row in items.toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == ITEMS:
            blocks.append(held)
            held = []
    found = None
    for block in [*blocks, held]:
        sent = spark.sparkContext.broadcast(BenchmarkIndex(block, distance, recall, shortest))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)]) // AT_ONCE
                cuts = np.r_[0, np.flatnonzero(np.diff(sizes)) + 1, batch.num_rows]
                for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                    rows = sent.value.search(batch.column(1)[low:high].to_pylist())
                    if rows:
                        text, item, first, n, edits, size = (np.array(c) for c in zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(text + low)), *map(pa.array, (item, first, n, edits, 1 - edits / size))],
                            ["doc_id", "item_id", "first_word", "n_words", "distance", "similarity"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keeps the documents that hold no benchmark item; one with a null doc_id is kept."""
    return docs.join(find_benchmark_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
