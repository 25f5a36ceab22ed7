"""Licence scans with a generalised suffix automaton over the words of licence notices.

The automaton accepts every run of words that occurs in a notice.  Reading a text through it gives,
at each word, the longest such run that ends there.  Long runs that follow one another in both text
and notice are chained into spans, so a notice is also found where words were changed or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyloom.llm.common import documents
from skyloom.llm.license_templates import PHRASES, TEMPLATES

#: Lower-case letters, digits and all bytes of other scripts stay; anything else parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


class SuffixAutomaton:
    """Accepts every run of words of the given notices.

    `ends[state]` has, for each notice in which the state's runs occur, the place after the first one.
    `phrases[state]` has the phrases that end the state's runs, with their lengths.
    """

    def __init__(self, notices: list[list[bytes]], phrases: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for n, words in enumerate([*notices, *phrases]):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._add(last, word)
                if n < len(notices):
                    self.ends[last].setdefault(n, at)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for n, at in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[n] = min(at, above.get(n, at))
        own: dict[int, int] = {}
        for p, words in enumerate(phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            own[state] = p
        self.phrases: list[list[tuple[int, int]]] = []
        for state in range(len(self.link)):
            found, up = [], state
            while up > 0:
                if up in own:
                    found.append((own[up], len(phrases[own[up]])))
                up = self.link[up]
            self.phrases.append(found)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.ends.append({})
        self.link[state] = len(self.link) - 1
        return self.link[state]

    def _redirect(self, state: int, word: bytes, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _add(self, last: int, word: bytes) -> int:
        """State of the run that `word` makes longer; a longer run of another notice is split off if need be."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            part = self._copy(known, self.length[last] + 1)
            self._redirect(last, word, known, part)
            return part
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.ends.append({})
        self.link.append(0)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            below = self.next[state][word]
            if self.length[below] > self.length[state] + 1:
                part = self._copy(below, self.length[state] + 1)
                self._redirect(state, word, below, part)
                below = part
            self.link[new] = below
        return new

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        """Longest runs as (start, length, state), and places of phrases as (start, phrase)."""
        runs, places, state, size, after = [], [], 0, 0, -1
        step, links, lengths = self.next, self.link, self.length
        for at in [i for i, w in enumerate(words) if w in step[0]]:
            if at != after and size:
                runs.append((after - size, size, state))
                state = size = 0
            word = words[at]
            if word not in step[state]:
                runs.append((at - size, size, state))
                while word not in step[state]:
                    state = links[state]
                size = lengths[state]
            state, size, after = step[state][word], size + 1, at + 1
            for phrase, n in self.phrases[state]:
                if size >= n:
                    places.append((after - n, phrase))
        if size:
            runs.append((after - size, size, state))
        return runs, places


class LicenseScanner:
    """Finds notices and phrases in texts."""

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str], shortest: int, gap: int, enough: float):
        named = [(label, words_of(t)) for label, texts in templates.items() for t in texts]
        self.labels, self.sizes = [n for n, _ in named], [len(w) for _, w in named]
        self.phrase_labels = list(phrases.values())
        self.automaton = SuffixAutomaton([w for _, w in named], [words_of(p) for p in phrases])
        self.shortest, self.gap, self.enough = shortest, gap, enough

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains runs of one notice; each chain gives (label, first word, words, share of the notice covered)."""
        chains: dict[int, list[list[int]]] = {}
        for start, size, state in runs:
            if size < self.shortest:
                continue
            for notice, end in self.automaton.ends[state].items():
                own = chains.setdefault(notice, [])
                last = own[-1] if own else None
                if last and start - last[1] <= self.gap and end > last[2]:
                    new = min(size, end - last[2])
                    own[-1] = [last[0], start + size, end, last[3] + new]
                else:
                    own.append([start, start + size, end, size])
        return sorted((self.labels[n], c[0], c[1] - c[0], min(1.0, c[3] / self.sizes[n])) for n, own in chains.items() for c in own)

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        runs, places = self.automaton.read(words)
        spans = self.spans(runs)
        base = {self.phrase_labels[p] for _, p in places}
        found = [s for s in spans if s[3] >= self.enough]
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places)[0] if places else None,
            "last_word": max(places)[0] if places else None, "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {s[0] for s in found})),
            "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
            "spans": [dict(zip(("label", "first_word", "n_words", "covered"), s, strict=True)) for s in found]}


COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
           "spans array<struct<label: string, first_word: long, n_words: long, covered: double>>")


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, shortest: int = 4,
    gap: int = 8, enough: float = 0.8,
) -> DataFrame:
    """Scans whole texts for licences: one row for each document, with doc_id and the columns below.

    n_base, first_word, last_word and base_labels tell of the places where a phrase stands; spans has
    the notices found, each at least `enough` covered by runs of `shortest` or more words that leave out
    at most `gap` words; labels has both; score is 1 with a phrase, else the best share of a notice.
    Null and empty texts have no words and no labels; rows that repeat are each scanned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(LicenseScanner(templates, phrases, shortest, gap, enough))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_pylist([sent.value.scan(t.as_py()) for t in batch.column(1)], schema=FOUND)
            for part in found.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays([batch.column(0), *part.columns], ["doc_id", *part.schema.names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {COLUMNS}")


SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("covered", pa.float64())])
FOUND = pa.schema([
    *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.string()),
    ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(SPAN))])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(documents(spark, folder))
