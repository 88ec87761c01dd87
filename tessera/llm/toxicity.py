"""Toxicity scores from two Kneser-Ney language models of the characters in words.

One model is of toxic texts, one of ordinary ones. Both discount what they counted and back off
to the same shorter runs, weighted by how many different characters these follow. So a rare
expression counts for what it shows, not for the size of either class. Runs start no earlier than
their word, so a word's log-likelihood ratio tells how much more often toxic texts use it, or
words that begin like it. A text's evidence is the sum over its words that clearly speak for
toxicity, by the length of the text. A logistic curve, fitted on labelled texts that the models
have not seen, turns the evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import ASCII_LOWER, NOT_BLANK, Texts, slices

#: Bytes in a run (of UTF-8, A-Z lower-cased), and what is taken off each count. Runs seen no more
#: often than that in either class say no more than the runs they continue.
RUN = 7
DISCOUNT = 3.0
KINDS_DISCOUNT = 0.75
#: A word counts from this log-likelihood ratio on. Longer words, as of scripts without blanks, are cut.
CLEAR = 3.0
WORD_BYTES = 32
#: Shorter texts count as having so many words.
LEAST_WORDS = 50
BLANK = 0x20
#: A task adds up the counts of about so many runs before they are shuffled.
MERGED_RUNS = 3_000_000
#: A task holds a part of the model with about so many runs (some 100 MB) at a time.
PART_RUNS = 4_000_000
#: So many slices of texts go through one part after another, if there are several.
PART_SLICES = 16
#: At most so many labelled texts, chosen by a hash of their id, set the curve.
MAX_CURVE_ROWS = 20_000
TOXIC_FROM = 0.3
#: Up to so many labels (some 50 MB) go to every task; with more, texts and labels are shuffled.
MAX_SENT_LABELS = 2_000_000

HELD_OUT = 2  # of four folds by document id


class Table(NamedTuple):
    """Log-likelihood ratios by key. Those of place ``p`` stand from ``first[p]`` to ``first[p + 1]``."""

    first: np.ndarray
    keys: np.ndarray
    ratios: np.ndarray

    def get(self, keys: np.ndarray, missing: float) -> np.ndarray:
        found = np.full(len(keys), missing, np.float32)
        place = keys % (len(self.first) - 1)
        at, end = self.first[place], self.first[place + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            here = at[left]
            same = self.keys[here] == keys[left]
            found[left[same]] = self.ratios[here[same]]
            at[left] += 1
            left = left[~same & (here + 1 < end[left])]
        return found


def table_of(keys: np.ndarray, ratios: np.ndarray) -> Table:
    """A table of all ``keys``, which are distinct."""
    n = 2 * len(keys) + 1
    place = keys % n
    order = np.argsort(place, kind="stable")
    first = np.append(0, np.cumsum(np.bincount(place, minlength=n)))
    return Table(first, keys[order], ratios[order])


class Model(NamedTuple):
    """The ratios of all runs, and of contexts for runs that weren't counted; and the curve.

    A context stands under its complement, in the same part as the runs that go on from it.
    """

    parts: Sequence[Broadcast[Table]]
    slope: float = 1.0
    middle: float = 0.0


def part_of(context, n_parts: int):
    """The part that has a context, given as a column or an array."""
    return context % 65_521 % n_parts


def fold(doc_id: Column) -> Column:
    """0 to 3, by a checksum of the id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4))


def spaced(texts: Texts) -> Texts:
    """The texts in lower case, with every blank character a space and one more space before each text."""
    data = np.where(NOT_BLANK[texts.data], ASCII_LOWER[texts.data], BLANK)
    return Texts(texts.first, np.insert(data, texts.offsets[:-1], BLANK), texts.offsets + np.arange(len(texts.offsets)))


def runs_of(texts: Texts) -> np.ndarray:
    """The run that ends at each byte of :func:`spaced` texts as a number, its last byte lowest.

    It goes back to the space before its word at most; that of a space holds the word before.
    """
    data = texts.data.astype(np.int64)
    runs, goes_on = data.copy(), np.ones(len(data), bool)
    goes_on[texts.offsets[:-1]] = False
    for back in range(1, RUN):
        runs[back:] |= np.where(goes_on[back:], data[:-back], 0) << 8 * back
        goes_on[back:] &= data[:-back] != BLANK
    return runs


def count_runs(labelled: DataFrame) -> DataFrame:
    """``run, part, toxic, ordinary``: how often each run stands in texts of either class.

    ``labelled`` has ``text, toxic, part``; counts are kept apart by ``part``, 0 or 1.
    """

    def merged(found: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        kinds, place = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(place, np.concatenate(times)).astype(np.int64)
        columns = [kinds >> 2, kinds >> 1 & 1, np.where(kinds & 1, n, 0), np.where(kinds & 1, 0, n)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = [], []
        for batch in batches:
            classes = 2 * batch.column("part").to_numpy() + (batch.column("toxic").to_numpy() == 1)
            for texts in map(spaced, slices(batch.column("text"))):
                own = np.repeat(classes[texts.first : texts.first + len(texts.offsets) - 1], np.diff(texts.offsets))
                for kept, new in zip((found, times), np.unique(runs_of(texts) << 2 | own, return_counts=True)):
                    kept.append(new)
                if sum(map(len, found)) > MERGED_RUNS:
                    yield merged(found, times)
                    found, times = [], []
        if found:
            yield merged(found, times)

    names = ["run", "part", "toxic", "ordinary"]
    counts = labelled.select("text", "toxic", "part").mapInArrow(counted, ", ".join(f"{name} long" for name in names))
    return counts.groupBy("run", "part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def learn_models(counts: DataFrame, part_runs: int = PART_RUNS) -> Model:
    """The two models' ratios from ``run, toxic, ordinary``, in parts of about ``part_runs`` runs."""
    counts = counts.withColumns({"context": F.expr("run >> 8"), "ending": F.expr(f"run & {(1 << 8 * (RUN - 1)) - 1}")})
    contexts = counts.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")],
        *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_taken") for c in ("toxic", "ordinary")],
    )

    def left_over(c: str) -> Column:  # what discounts leave to shorter runs
        return F.when(F.col(f"{c}_total") > 0, F.col(f"{c}_taken") / F.col(f"{c}_total")).otherwise(1.0)

    endings = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("before"))
    shorter = endings.groupBy(F.expr("ending >> 8").alias("start")).agg(
        F.sum("before").alias("all_before"), F.count(F.lit(1)).alias("kinds")
    )
    shared = endings.join(shorter, F.expr("ending >> 8") == F.col("start")).select(
        "ending", ((F.col("before") - KINDS_DISCOUNT + KINDS_DISCOUNT * F.col("kinds") / 256) / F.col("all_before")).alias("shared")
    )

    def likelihood(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{c}_total"), F.lit(1))
        return own + left_over(c) * F.col("shared")

    joined = counts.join(contexts, "context").join(shared, "ending")
    ratio = F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").alias("ratio")
    # Other runs have the ratio of their context, and other contexts that of unseen ones, which is 0.
    runs = joined.where(F.greatest("toxic", "ordinary") > DISCOUNT).select("context", F.col("run").alias("key"), ratio)
    ratio = F.log(left_over("toxic") / left_over("ordinary")).cast("float").alias("ratio")
    backed_off = contexts.select("context", F.expr("~context").alias("key"), ratio).where("ratio <> 0")
    ratios = stored(runs.unionByName(backed_off), "run-ratios")
    n_parts = max(1, -(-ratios.where("key >= 0").count() // part_runs))
    parts = []
    for k in range(n_parts):
        found = ratios.where(part_of(F.col("context"), n_parts) == k).select("key", "ratio").toArrow()
        table = table_of(found["key"].to_numpy(), found["ratio"].to_numpy())
        parts.append(counts.sparkSession.sparkContext.broadcast(table))
    return Model(parts)


def ratios_of(group: Sequence[Texts], parts: Sequence[Broadcast[Table]]) -> list[np.ndarray]:
    """For each slice, the ratio of the run that ends at each byte."""
    out = [np.zeros(len(texts.data), np.float32) for texts in group]
    for k, part in enumerate(parts):
        table = part.value
        for texts, ratios in zip(group, out):
            runs = runs_of(texts)
            own = np.flatnonzero(part_of(runs >> 8, len(parts)) == k) if len(parts) > 1 else np.arange(len(runs))
            found = table.get(runs[own], np.nan)
            unseen = np.flatnonzero(np.isnan(found))
            found[unseen] = table.get(~(runs[own[unseen]] >> 8), 0)
            ratios[own] = found
        if len(parts) > 1 and getattr(part, "_path", None):
            vars(part).pop("_value", None)  # or the task would come to hold all parts
    return out


def evidence(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    """Each text's sum of the clear ratios of its words, by the number of its words; on a logarithmic
    scale, so that one text that repeats a word without end doesn't bend the curve."""
    blank = texts.data == BLANK
    starts = blank & ~np.append(blank[1:], True)
    starts[texts.offsets[:-1]] = True
    place = np.arange(len(blank))
    words = np.flatnonzero((place - np.maximum.accumulate(np.where(starts, place, 0))) % WORD_BYTES == 0)
    ratio = np.add.reduceat(ratios, words, dtype=np.float64)
    first = np.searchsorted(words, texts.offsets[:-1])
    n_words = np.diff(np.append(first, len(words)))
    return np.log1p(10 * np.add.reduceat(np.where(ratio > CLEAR, ratio, 0), first) / np.maximum(n_words, LEAST_WORDS))


def score_texts(rows: DataFrame, model: Model) -> DataFrame:
    """``row`` of each of ``row, text`` with its ``evidence`` and ``score``, from 0 to 1."""
    at_once = PART_SLICES if len(model.parts) > 1 else 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [np.zeros(0)], list(map(spaced, slices(batch.column("text"))))
            for k in range(0, len(texts), at_once):
                group = texts[k : k + at_once]
                found += map(evidence, group, ratios_of(group, model.parts))
            found = np.concatenate(found)
            score = 1 / (1 + np.exp(-np.clip(model.slope * (found - model.middle), -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(found), pa.array(score)], names=["row", "evidence", "score"]
            )

    schema = rows.select("row", F.lit(0.0).alias("evidence"), F.lit(0.0).alias("score")).schema
    return rows.select("row", "text").mapInArrow(scored, schema)


def fit_curve(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits best; a small penalty keeps the slope finite."""
    if not len(found) or toxic.all() or not toxic.any():
        return 1.0, 0.0
    centre, spread = found.mean(), found.std() or 1.0
    x = np.column_stack([(found - centre) / spread, np.ones(len(found))])
    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - [0.1 * weights[0], 0]
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag([0.1, 1e-6]), gradient)
        weights += step * min(1, 2 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    slope = max(weights[0] / spread, 1e-3)
    return float(slope), float(centre - weights[1] / slope)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Model:
    """Models and curve from ``documents`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``: 0 or 1).

    All labelled texts of three of four folds are counted; the held-out fold is never read. The
    curve is set on one of the three, with models of the other two. Null labels and unknown ids
    don't count. Without labelled texts every score is 0.5.
    """
    part = fold(F.col("doc_id"))
    labels = (
        labels.where(F.col("toxic").isNotNull() & (part != HELD_OUT))
        .select("doc_id", F.col("toxic").cast("long"), (part > HELD_OUT).cast("long").alias("part"))
    )
    texts = documents.select("doc_id", "text")
    sent = F.broadcast(labels) if labels.count() <= MAX_SENT_LABELS else labels
    counts = stored(count_runs(texts.join(sent, "doc_id")), "character-runs")
    chosen = labels.where("part = 1").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_CURVE_ROWS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select(F.struct("toxic").alias("row"), "text")
    seen = score_texts(rows, learn_models(counts.where("part = 0"))).select("row.toxic", "evidence").toPandas()
    seen = seen.sort_values(["toxic", "evidence"])
    slope, middle = fit_curve(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    every = counts.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    return learn_models(every)._replace(slope=slope, middle=middle)


def judge_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: ``doc_id, held_out`` (its label was not read), ``score, predicted``.

    Null and empty texts are scored too, as texts without evidence.
    """
    scored = score_texts(documents.select(F.struct("doc_id").alias("row"), "text"), model)
    return scored.select(
        "row.doc_id",
        F.coalesce(fold(F.col("row.doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def judge_stored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every stored document, by models of the stored labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_toxicity(documents, learn_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
