"""Benchmark passages inside documents, found with a suffix automaton of all test items.

The automaton holds every run of words of every item. A document's words are streamed through
it while the length of the longest match that ends at each word is tracked; a match as long as
a window means that the window's words are in an item. Only stretches whose every short run of
words is known to the benchmark are streamed, which leaves out almost all of a clean corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import ALPHANUMERIC, Texts, Words, shingles, slices, words

#: So many consecutive words of an item; a shorter item is one window as a whole.
WINDOW = 13
#: A document is contaminated if windows cover at least one in so many of its words.
ONE_WORD_IN = 20
#: A task holds items of about so many characters at a time. A larger benchmark goes through it in parts.
PART_CHARS = 5_000_000


class SuffixAutomaton:
    """A generalised suffix automaton over items, each a sequence of word hashes."""

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str]] = []
        self.whole: dict[int, tuple[int, set[str]]] = {}  # state: length and names of short items that end there
        for name, sequence in items:
            state, visited = 0, []
            for word in sequence:
                state = self._extend(state, word)
                visited.append(state)
            if len(sequence) >= window:
                ends += [(state, name) for state in visited[window - 1 :]]
            elif sequence:
                ends.append((visited[-1], name))
        short = {name: len(sequence) for name, sequence in items if 0 < len(sequence) < window}
        self.names: list[set[str]] = [set() for _ in self.link]
        for state, name in ends:
            if name not in short:
                self.names[state].add(name)
        for name, sequence in items:  # after all splits of states
            if 0 < len(sequence) < window:
                state = 0
                for word in sequence:
                    state = self.next[state][word]
                self.whole.setdefault(state, (len(sequence), set()))[1].add(name)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= window:
                self.names[self.link[state]] |= self.names[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The part of ``target`` that is no longer than a step from ``state``."""
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[new] = target if fits else self._split(last, word, target)
        return new

    def matches(self, sequence: Sequence[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, word after the last, and item names of each window that occurs."""
        state = matched = 0
        for at, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            here = state
            while here > 0:
                if here in self.whole and self.whole[here][0] <= matched:
                    yield at - self.whole[here][0], at, self.whole[here][1]
                if self.length[self.link[here]] < self.window <= min(matched, self.length[here]):
                    yield at - self.window, at, self.names[here]
                here = self.link[here]


class Benchmark:
    """Test items ready to be searched for: ``(item_id, text)`` pairs."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int = WINDOW):
        sequences: list[tuple[str, list[int]]] = []
        grams = [np.zeros(0, np.uint64)]
        column = pa.array([text for _, text in items], pa.string())
        parts = [(texts, words(texts, ALPHANUMERIC, lower=True)) for texts in slices(column)]
        for texts, found in parts:
            cuts = np.searchsorted(found.text, np.arange(len(texts.offsets)))
            for k in range(len(texts.offsets) - 1):
                sequences.append((str(items[texts.first + k][0]), found.hash[cuts[k] : cuts[k + 1]].tolist()))
        #: Each window holds a run of so many words.
        self.gram = min([window, *(len(s) for _, s in sequences if s)])
        for _, found in parts:
            grams.append(shingles(found.text, found.hash, self.gram)[1])
        self.grams = np.unique(np.concatenate(grams))
        # Items that share an id are told apart by their place while the automaton is built.
        self.ids = [name for name, _ in sequences]
        self.sequences, self.window = [(k, s) for k, (_, s) in enumerate(sequences)], window

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        """Made when a text first has a run of words that an item has."""
        return SuffixAutomaton(self.sequences, self.window)

    def hits(self, found: Words, n_texts: int) -> tuple[np.ndarray, list[set[str]]]:
        """Whether each word is inside a window, and the ids of each text's items."""
        hit, items = np.zeros(len(found.hash), bool), [set() for _ in range(n_texts)]
        run, run_hash = shingles(found.text, found.hash, self.gram)
        if not len(self.grams) or not len(run):
            return hit, items
        at = np.minimum(np.searchsorted(self.grams, run_hash), len(self.grams) - 1)
        run = run[self.grams[at] == run_hash]
        if not len(run):
            return hit, items
        breaks = np.flatnonzero((np.diff(run) != 1) | (np.diff(found.text[run]) != 0)) + 1
        for begin, last in zip(run[np.append(0, breaks)], run[np.append(breaks, len(run)) - 1]):
            text = int(found.text[begin])
            for first, end, names in self.automaton.matches(found.hash[begin : last + self.gram].tolist()):
                hit[begin + first : begin + end] = True
                items[text].update(self.ids[k] for k in names)
        return hit, items


def _cut(texts: Texts, k: int, start: np.ndarray, end: np.ndarray) -> str:
    """Text ``k`` without the bytes from each start to its end."""
    keep = np.zeros(texts.offsets[k + 1] - texts.offsets[k] + 1, np.int64)
    np.add.at(keep, start - texts.offsets[k], 1)
    np.add.at(keep, end - texts.offsets[k], -1)
    return texts.data[texts.offsets[k] : texts.offsets[k + 1]][np.cumsum(keep[:-1]) == 0].tobytes().decode()


def find_contamination(rows: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``row`` of each of ``row, text`` with ``n_words, n_hit, items, contaminated, cleaned``.

    Words are runs of digits, letters and other characters beyond ASCII, with A-Z lower-cased.
    ``n_hit`` words stand inside some window of ``benchmark`` (``item_id, text``), ``items`` are
    the ids of the items with such windows, sorted as strings. ``cleaned`` is a contaminated
    text without those words and what stands between them, else null. Null and empty texts
    have no words, and items without words never occur; an item without id is named ``None``.
    A benchmark of more than ``part_chars`` characters is searched for in parts, whose hits are
    united before words are counted.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = max(1, -(-size // part_chars))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    shared = []
    for k in range(n_parts):
        items = benchmark.where(part == k).select("item_id", "text").collect()
        shared.append(rows.sparkSession.sparkContext.broadcast([(str(r[0]), r[1]) for r in items]))

    def hits_of(group: list[Texts], tests: Iterable[Benchmark]) -> Iterator[tuple[Texts, Words, np.ndarray, list[set[str]]]]:
        """Each slice with its words, which of them any test hits, and the ids of each text's items."""
        out = []
        for texts in group:
            found, n = words(texts, ALPHANUMERIC, lower=True), len(texts.offsets) - 1
            out.append((texts, found, np.zeros(len(found.hash), bool), [set() for _ in range(n)]))
        for test in tests:
            for _, found, hit, names in out:
                new, more = test.hits(found, len(names))
                hit |= new
                for own, others in zip(names, more):
                    own |= others
        yield from out

    def made(part: Broadcast) -> Benchmark:
        test = Benchmark(part.value)
        if getattr(part, "_path", None):
            vars(part).pop("_value", None)  # or the task would come to hold all parts
        return test

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = [made(shared[0])] if n_parts == 1 else []
        for batch in batches:
            texts_ = slices(batch.column("text"))
            groups = ([texts] for texts in texts_) if only else [list(texts_)]
            for texts, found, hit, names in (x for group in groups for x in hits_of(group, only or map(made, shared))):
                n = len(names)
                n_words = np.bincount(found.text, minlength=n)
                n_hit = np.bincount(found.text[hit], minlength=n)
                bad = (n_hit > 0) & (ONE_WORD_IN * n_hit >= n_words)
                cleaned: list[str | None] = [None] * n
                for k in np.flatnonzero(bad):
                    own = np.flatnonzero(hit & (found.text == k))
                    joined = np.append(own[1:] == own[:-1] + 1, False)
                    end = np.where(joined, found.start[np.minimum(own + 1, len(hit) - 1)], found.end[own])
                    cleaned[k] = _cut(texts, k, found.start[own], end)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(texts.first, n),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_hit, pa.int64()),
                        pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                        pa.array(bad),
                        pa.array(cleaned, pa.string()),
                    ],
                    names=["row", "n_words", "n_hit", "items", "contaminated", "cleaned"],
                )

    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("contaminated", T.BooleanType()),
            T.StructField("cleaned", T.StringType()),
        ]
    )
    return rows.select("row", "text").mapInArrow(searched, schema)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``items_sha256`` is of the item ids, sorted as strings and joined by commas.
    """
    found = find_contamination(documents.select(F.struct("doc_id").alias("row"), "text"), benchmark)
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged and with all their columns."""
    found = find_contamination(documents.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(~F.col("contaminated")).select("row.*")


def report_stored_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return contamination_report(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
