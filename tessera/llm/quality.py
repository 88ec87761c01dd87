"""Keep-or-reject rules for documents, learned from labelled statistics.

Every text is measured once. From the statistics of labelled documents a decision list is
learned by sequential covering: a rule is grown one threshold at a time while it gets purer,
pruned on rows it was not grown on, and the rows it covers are set aside before the next. The
list is readable and runs as one conditional Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import NOT_BLANK, Texts, shingles, slices, span_hashes, spans, words

#: What is measured of a text; all are counts. See :func:`measure`.
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks", "n_lines",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: At most so many labelled documents are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: A learned rule must reject bad documents with at least this share, on rows it wasn't grown on.
MIN_PRECISION = 0.95
MAX_CONDITIONS = 4

_SYMBOL, _CAPITAL, _DIGIT, _MARK = (np.isin(np.arange(256), np.frombuffer(s, np.uint8)) for s in (
    b"#*$%&|<>", bytes(range(0x41, 0x5B)), b"0123456789", b"!?.,;:",
))
_NOT_BREAK = np.arange(256) != 0x0A
_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80  # of a character


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value stands in ``values`` more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return hashes ^ ((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """:data:`STATISTICS` of each text of a slice.

    Words are runs of characters other than blank and tab to carriage return, and
    ``word_chars`` their code points. ``n_dup_lines`` are lines with a word that equal an
    earlier line; ``n_repeat_words`` words inside any run of eight that the text holds twice.
    """
    n = len(texts.offsets) - 1
    found = words(texts)

    def counted(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[texts.data]))
        return np.diff(total[texts.offsets])

    first = np.append(0, np.cumsum(_FIRST_BYTE[texts.data]))
    line_text, start, end = spans(texts, _NOT_BREAK)
    worded = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)
    line_text, start, end = line_text[worded], start[worded], end[worded]
    lines = _within(line_text, span_hashes(texts.data, start, end))
    distinct = np.unique(lines, return_index=True)[1]
    run, run_hash = shingles(found.text, found.hash, WINDOW)
    run = run[_repeated(_within(found.text[run], run_hash))]
    steps = np.zeros(len(found.text) + 1, np.int64)
    np.add.at(steps, run, 1)
    np.add.at(steps, run + WINDOW, -1)
    return {
        "n_words": np.bincount(found.text, minlength=n),
        "word_chars": np.bincount(found.text, first[found.end] - first[found.start], n).astype(np.int64),
        "n_symbols": counted(_SYMBOL),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": np.bincount(found.text[np.cumsum(steps[:-1]) > 0], minlength=n),
        "n_capitals": counted(_CAPITAL),
        "n_digits": counted(_DIGIT),
        "n_marks": counted(_MARK),
        "n_lines": np.bincount(line_text, minlength=n),
    }


def with_statistics(rows: DataFrame) -> DataFrame:
    """``row`` of each row of ``row, text``, with the statistics of its text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                columns = measure(texts)
                row = batch.column("row").slice(texts.first, len(texts.offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [row, *(pa.array(columns[name], pa.int64()) for name in STATISTICS)], names=["row", *STATISTICS]
                )

    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.LongType()) for name in STATISTICS)])
    return rows.select("row", "text").mapInArrow(measured, schema)


#: What thresholds are set on: shares, so that rules hold for texts of any length.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


class Condition(NamedTuple):
    ratio: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> Column | np.ndarray:
        """Of numpy arrays or Spark columns alike."""
        return (operator.gt if self.above else operator.le)(values[self.ratio], self.threshold)


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Adds the threshold with the largest information gain for bad rows until only those are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and (rows & ~bad).any():
        before = np.log2((rows & bad).sum() / rows.sum())
        best = (0.0, None)
        for name, column in values.items():
            order = np.argsort(column[rows], kind="stable")
            ordered, is_bad = column[rows][order], bad[rows][order]
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            below_bad, below = np.cumsum(is_bad)[cuts], cuts + 1.0
            for above, p, n in ((False, below_bad, below), (True, is_bad.sum() - below_bad, len(ordered) - below)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((ordered[at] + ordered[at + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = rows & best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that reject bad rows; empty where none is pure enough."""
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (left & growing & bad).any():
        rule = _grow(values, bad, left & growing)

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, values, left & ~growing)
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1)

        pruned = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = _covered(pruned, values, left & ~growing)
        if not pruned or (hit & bad).sum() < MIN_PRECISION * max(hit.sum(), 3):
            break
        rules.append(pruned)
        left &= ~_covered(pruned, values, left)
    return rules


def rejected(rules: list[Rule]) -> Column:
    """Whether the first rule that holds, if any, rejects a row with :data:`STATISTICS`."""
    values = {name: F.col(a) / F.greatest(F.col(b), F.lit(1)) for name, (a, b) in RATIOS.items()}
    verdict = F.when(F.lit(False), True)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.holds(values)
        verdict = verdict.when(holds, True)
    return verdict.otherwise(False)


def fails_base() -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rules_from_labels(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules learned from at most ``max_labelled`` labelled documents that pass the base rules.

    ``labels`` has ``doc_id, quality`` (0: bad); null qualities and unknown ids don't count.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.struct("quality").alias("row"), "text")
    )
    table = with_statistics(rows).where(~fails_base()).select("row.quality", *STATISTICS).toPandas()
    # Spark may hand rows over in any order.
    table = table.sort_values(["quality", *STATISTICS], ignore_index=True)
    values = {name: (table[a] / table[b].clip(lower=1)).to_numpy(float) for name, (a, b) in RATIOS.items()}
    return learn_rules(values, (table["quality"] == 0).to_numpy(bool))


def judge_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict of each document: ``doc_id``, :data:`STATISTICS`, ``base_failed, kept``.

    Null and empty texts have no words, so they fail. Repeated rows have a row each; other
    columns are ignored.
    """
    measured = with_statistics(documents.select(F.struct("doc_id").alias("row"), "text"))
    return measured.select("row.doc_id", *STATISTICS, fails_base().alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & ~rejected(rules)
    )


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base rules and ``rules``, with all their columns."""
    measured = with_statistics(documents.select(F.struct("*").alias("row"), "text"))
    return measured.where(~fails_base() & ~rejected(rules)).select("row.*")


def judge_stored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every stored document, by rules learned from the stored labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(documents, rules_from_labels(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
