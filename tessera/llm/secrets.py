"""Passwords, keys and tokens in documents: fixed patterns, and a tagger for what they miss.

The patterns find secrets of known forms. They also label a sample of documents, from which a
linear-chain conditional random field learns what secrets look like and where they stand: their
shape, the words beside them, and how much of the document looks like that. It tags each token
as the begin or inside of a secret, or as outside. Most tokens are outside whatever stands beside
them, which their weights show at once; only the stretches between them need a search.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Texts, slices, span_hashes, spans

#: Kinds of secrets of known form, in the order in which they are listed at the same place.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
TAGGED = "tagged"  # the kind of what only the tagger finds

#: At most so many documents, chosen by a hash of their id, are learned from.
MAX_SAMPLE = 20_000
LONG_TOKEN = 20

#: What secrets of other forms are made of, and how long they are; see :func:`with_other_forms`.
_ALPHABETS = [string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
              string.ascii_letters + string.digits + "+/_-"]
_LENGTHS = range(10, 44, 3)

BEGIN, INSIDE, OUTSIDE = range(3)
_KEYWORDS = re.compile(r"passw|pwd|secret|token|key|auth|credential|bearer|login", re.IGNORECASE)
_TOKEN = np.zeros(256, bool)
_TOKEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-.@", *range(0x80, 0x100)]] = True
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))


class Stretch(NamedTuple):
    """Tokens of one text, side by side: their bytes."""

    text: int
    start: list[int]
    end: list[int]


class Tokens(NamedTuple):
    """All tokens of a slice. ``shape`` and ``around`` are places of features; odd ones have a digit or are long."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    odd: np.ndarray
    shape: np.ndarray
    around: np.ndarray

    def stretch(self, own: np.ndarray) -> Stretch:
        return Stretch(int(self.text[own[0]]), self.start[own].tolist(), self.end[own].tolist())


class Tagger(NamedTuple):
    """Weights of each feature and of each step for the three tags."""

    features: dict[str, np.ndarray]
    steps: np.ndarray


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in :data:`PATTERNS`, and end of each match, in order."""
    found = [(m.start(), 0, m.end()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in PATTERNS["access"].finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    # Shorter runs of hexadecimal digits fail, and runs don't meet, so only long ones are looked for.
    found += [(m.start(), 2, m.end()) for m in _LONG_HEX.finditer(text)]
    return sorted(found)


_LONG_HEX = re.compile(f"[0-9a-f]{{{MIN_HEX},}}")


def _shape_features(token: str) -> tuple[str, ...]:
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^0Aa]", "-", re.sub(r"[^\W\d_]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", token)))))
    kinds = "".join(sorted(set(shape)))
    return (
        EVERY,
        f"characters {kinds}",
        f"changes {min(len(shape), 6)} of {kinds}",
        f"length {min(len(token).bit_length(), 7)}",
        f"length {min(len(token) // 4, 10)} of {kinds}",
    )


EVERY = "every token"
#: Features of what stands around a token, by place: the sign before it, keywords beside it, and the text's density.
AROUND = [
    (f"sign before {sign}", f"keyword before {before}", f"keyword after {after}", f"keyword {before} and sign {sign}", f"density {density}")
    for sign in ("", '"', "=")
    for before in (False, True)
    for after in (False, True)
    for density in range(5)
]


class Reader:
    """Finds the tokens of slices. Equal tokens are looked at once."""

    def __init__(self, remembered: int = 500_000):
        self.remembered, self.known = remembered, {}
        self.shapes: dict[tuple[str, ...], int] = {}  # features: place

    def _looked_at(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Twice the place of each token's shape, and one more for a keyword."""
        hashes, first, place = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self.known.clear()
        codes = []
        for key, k in zip(hashes.tolist(), first.tolist()):
            code = self.known.get(key)
            if code is None:
                token = data[start[k] : end[k]].tobytes().decode()
                shape = self.shapes.setdefault(_shape_features(token), len(self.shapes))
                code = self.known[key] = 2 * shape + bool(_KEYWORDS.search(token))
            codes.append(code)
        return np.array(codes, np.int64)[place]

    def __call__(self, texts: Texts) -> Tokens:
        text, start, end = spans(texts, _TOKEN)
        digits = np.append(0, np.cumsum(_DIGIT[texts.data]))
        odd = (digits[end] > digits[start]) | (end - start >= LONG_TOKEN)
        codes = self._looked_at(texts.data, start, end)
        beside = text[1:] == text[:-1]
        before, after = np.zeros(len(text), bool), np.zeros(len(text), bool)
        before[1:], after[:-1] = beside & (codes[:-1] & 1 == 1), beside & (codes[1:] & 1 == 1)
        sign = np.zeros(len(text), np.int64)
        for back in (1, 2):
            at = start - back
            byte = np.where(at >= texts.offsets[text], texts.data[np.maximum(at, 0)], 0)
            sign = np.maximum(sign, np.where(np.isin(byte, [*b"=:"]), 2, np.isin(byte, [*b"\"'"])))
        n = len(texts.offsets) - 1
        share = 10 * np.bincount(text[odd], minlength=n) // np.maximum(np.bincount(text, minlength=n), 1)
        density = np.searchsorted([1, 2, 4, 8], share, "right")[text]
        return Tokens(text, start, end, odd, codes >> 1, ((sign * 2 + before) * 2 + after) * 5 + density)


def _offsets(texts: Texts, stretch: Stretch) -> list[tuple[int, int]]:
    """Start and end of the stretch's tokens in code points of their text."""
    begin = texts.offsets[stretch.text]
    at = len(texts.data[begin : stretch.start[0]].tobytes().decode())
    out, place = [], stretch.start[0]
    for start, end in zip(stretch.start, stretch.end):
        at += len(texts.data[place:start].tobytes().decode())
        size = len(texts.data[start:end].tobytes().decode())
        out.append((at, at + size))
        at, place = at + size, end
    return out


def _groups(own: np.ndarray, joined: np.ndarray) -> list[np.ndarray]:
    """``own`` cut wherever a token isn't the next one or isn't ``joined`` to the one before it."""
    return np.split(own, np.flatnonzero((np.diff(own) != 1) | ~joined[own[1:]]) + 1) if len(own) else []


def labelled_stretches(documents: DataFrame) -> Counter:
    """How often stretches with the same features and tags, by the patterns, stand in ``documents`` (``text``).

    Every token is in one stretch. Stretches are cut between tokens outside, so each can be
    learned from by itself: an ordinary word alone, odd tokens and secrets with those beside them.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader()
        for batch in batches:
            column = batch.column("text")
            for texts in slices(column):
                tokens = read(texts)
                tags = np.full(len(tokens.text), OUTSIDE)
                cuts = np.searchsorted(tokens.text, np.arange(len(texts.offsets)))
                for k in range(len(texts.offsets) - 1):
                    values = _values(column[texts.first + k].as_py() or "")
                    if values:
                        own = np.arange(cuts[k], cuts[k + 1])
                        places = _offsets(texts, tokens.stretch(own)) if len(own) else []
                        inside = [next((v for v in values if v[0] <= a and b <= v[1]), None) for a, b in places]
                        for j, value in enumerate(inside):
                            if value:
                                tags[own[j]] = INSIDE if j and inside[j - 1] == value else BEGIN
                secret = tags != OUTSIDE
                joined = np.zeros(len(tags), bool)
                joined[1:] = (tokens.text[1:] == tokens.text[:-1]) & (secret[1:] | secret[:-1] | tokens.odd[1:] & tokens.odd[:-1])
                alone = ~joined & ~np.append(joined[1:], False)
                kinds = (tokens.shape * len(AROUND) + tokens.around) * 3 + tags
                found = Counter({(k,): n for k, n in zip(*(x.tolist() for x in np.unique(kinds[alone], return_counts=True)))})
                found.update(tuple(kinds[group].tolist()) for group in _groups(np.flatnonzero(~alone), joined))
                shapes = list(read.shapes)
                features = [[[*shapes[k // 3 // len(AROUND)], *AROUND[k // 3 % len(AROUND)]] for k in group] for group in found]
                columns = [
                    pa.array(features, pa.list_(pa.list_(pa.string()))),
                    pa.array([[k % 3 for k in group] for group in found], pa.list_(pa.int32())),
                    pa.array(list(found.values()), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["features", "tags", "n"])

    found = documents.select("text").mapInArrow(labelled, "features array<array<string>>, tags array<int>, n long")
    rows = found.groupBy("features", "tags").agg(F.sum("n").alias("n")).collect()
    return Counter(dict(sorted(((tuple(map(tuple, r["features"])), tuple(r["tags"])), r["n"]) for r in rows)))


def with_other_forms(examples: Mapping[tuple, int], seed: int = 0) -> Counter:
    """``examples``, and as many more of secrets in forms that the patterns may not know.

    The secrets of a corpus tend to look alike, and a tagger that has seen only those learns their
    letters and signs instead of what they are. So each found secret counts once more with its
    characters drawn anew from another alphabet, in another length, and after another sign, but still
    beside a keyword. Without any found secret nothing is added.
    """
    found = sum(n * sum(t == BEGIN for t in tags) for (_, tags), n in examples.items())
    rng = random.Random(seed)
    beside = [around for around in AROUND if "keyword before True" in around]
    forms = [
        ((*_shape_features("".join(rng.choices(alphabet, k=length))), *around),)
        for alphabet in _ALPHABETS
        for length in _LENGTHS
        for around in beside
    ]
    return Counter(examples) + Counter({(form, (BEGIN,)): n for form, n in Counter(rng.choices(forms, k=found)).items()} if found else {})


def _values(text: str) -> list[tuple[int, int]]:
    """Start and end of the secrets that the patterns find, without the names they are assigned to."""
    assigned = [(m.start(2), m.end()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= MIN_VALUE]
    return sorted(assigned + [(start, end) for start, kind, end in known_secrets(text) if kind])


def learn_tagger(examples: Mapping[tuple, int] | Iterable[tuple], steps: int = 200, penalty: float = 0.1) -> Tagger:
    """The weights under which the examples' tags are most likely, found by gradient ascent.

    An example is the features of each token of a stretch, and their tags; a mapping says how often each stands.
    """
    examples = Counter(examples)
    names = sorted({name for features, _ in examples for token in features for name in token})
    place = {name: k for k, name in enumerate(names)}
    weights, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
    speed_w, speed_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    by_length: dict[int, tuple[list, list, list]] = {}
    seen = np.ones(3)
    for (features, tags), n in examples.items():
        rows = by_length.setdefault(len(tags), ([], [], []))
        rows[2].append(n)
        seen += n * np.bincount(tags, minlength=3)
        rows[0].append([[place[name] for name in token] for token in features])
        rows[1].append(tags)
    batches = [(np.array(x), np.array(y), np.array(n, float)) for x, y, n in by_length.values()]
    if EVERY in place:  # secrets are rare; to start from that leaves the steps to what sets them apart
        weights[place[EVERY]] = np.log(seen / seen.sum())
    for _ in range(steps if batches else 0):
        gain_w, gain_m = -penalty * weights, -penalty * moves
        for x, y, times in batches:
            emit, n, size = weights[x].sum(2), len(y), y.shape[1]  # each stretch stands between tokens outside
            forward, backward = np.empty((size, n, 3)), np.empty((size, n, 3))
            forward[0] = moves[OUTSIDE] + emit[:, 0]
            for k in range(1, size):
                forward[k] = np.logaddexp.reduce(forward[k - 1][:, :, None] + moves, axis=1) + emit[:, k]
            backward[-1] = moves[:, OUTSIDE]
            for k in range(size - 2, -1, -1):
                backward[k] = np.logaddexp.reduce(moves + (emit[:, k + 1] + backward[k + 1])[:, None], axis=2)
            total = np.logaddexp.reduce(forward[-1] + backward[-1], axis=1)[:, None]
            for k in range(size):
                wrong = times[:, None] * (np.eye(3)[y[:, k]] - np.exp(forward[k] + backward[k] - total))
                np.add.at(gain_w, x[:, k], wrong[:, None])
                if k:
                    pair = forward[k - 1][:, :, None] + moves + (emit[:, k] + backward[k])[:, None] - total[:, :, None]
                    gain_m -= (times[:, None, None] * np.exp(pair)).sum(0)
                    np.add.at(gain_m, (y[:, k - 1], y[:, k]), times)
            gain_m[OUTSIDE] += times @ (np.eye(3)[y[:, 0]] - np.exp(forward[0] + backward[0] - total))
            gain_m[:, OUTSIDE] += times @ (np.eye(3)[y[:, -1]] - np.exp(forward[-1] + backward[-1] - total))
        speed_w += gain_w**2
        speed_m += gain_m**2
        weights += 0.5 * gain_w / np.sqrt(speed_w)
        moves += 0.5 * gain_m / np.sqrt(speed_m)
    moves[OUTSIDE, INSIDE] = -np.inf  # nothing goes on that hasn't begun
    if not batches:
        moves[:, :OUTSIDE] = -np.inf
    return Tagger({name: weights[k] for name, k in place.items()}, moves)


def emissions(tagger: Tagger, features: Iterable[Sequence[str]]) -> np.ndarray:
    """The weight of each tag for each token; unknown features say nothing."""
    none = np.zeros(3)
    return np.array([sum((tagger.features.get(name, none) for name in token), none) for token in features]).reshape(-1, 3)


def best_tags(emit: np.ndarray, steps: np.ndarray) -> tuple[int, ...]:
    """The most likely tags of a stretch between tokens outside, by Viterbi's algorithm."""
    best, came = steps[OUTSIDE] + emit[0], []
    for own in emit[1:]:
        ways = best[:, None] + steps
        came.append(ways.argmax(0))
        best = ways.max(0) + own
    tags = [int((best + steps[:, OUTSIDE]).argmax())]
    for back in reversed(came):
        tags.append(int(back[tags[-1]]))
    return tuple(tags[::-1])


def tag(tagger: Tagger, features: Sequence[Sequence[str]]) -> tuple[int, ...]:
    """The most likely tags of a stretch with these features."""
    return best_tags(emissions(tagger, features), tagger.steps)


def surely_outside(emit: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Which tokens are outside in the most likely tags, whatever the others are.

    Any tags with such a token in a secret get likelier if it is put outside, and the next one,
    if it went on from there, begins a secret instead.
    """
    following = np.append(emit[1:, BEGIN] - emit[1:, INSIDE], np.inf)  # nothing goes on after the last
    sure = np.ones(len(emit), bool)
    for t in (BEGIN, INSIDE):
        came = (steps[:, OUTSIDE] - steps[:, t]).min()
        ends = min(steps[OUTSIDE, n] - steps[t, n] for n in (BEGIN, OUTSIDE))
        goes_on = steps[OUTSIDE, BEGIN] - steps[t, INSIDE] + (steps[BEGIN] - steps[INSIDE]).min()
        sure &= emit[:, OUTSIDE] - emit[:, t] + came + np.minimum(ends, goes_on + following) > 0
    return sure


def sample_for_tagger(documents: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """The documents that the tagger learns from."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def find_secrets(rows: DataFrame, tagger: Tagger) -> DataFrame:
    """``row`` of each of ``row, text`` with its secrets: an array of ``kind, start, end``.

    Places are in code points, ends exclusive, and secrets are in order of start and then kind.
    All matches of :data:`PATTERNS` are kept, also where kinds overlap. What the tagger adds
    touches none of them. Null and empty texts have no secrets.
    """
    kinds = [*PATTERNS, TAGGED]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, around = Reader(), emissions(tagger, AROUND)
        for batch in batches:
            found = [known_secrets(text or "") for text in batch.column("text").to_pylist()]
            for texts in slices(batch.column("text")) if tagger.features else ():
                tokens = read(texts)
                emit = emissions(tagger, read.shapes)[tokens.shape] + around[tokens.around]
                joined = np.append(False, tokens.text[1:] == tokens.text[:-1])[: len(emit)]
                for group in _groups(np.flatnonzero(~surely_outside(emit, tagger.steps)), joined):
                    tags = best_tags(emit[group], tagger.steps)
                    if all(t == OUTSIDE for t in tags):
                        continue
                    stretch = tokens.stretch(group)
                    known, new = found[texts.first + stretch.text], []
                    for t, (start, end) in zip(tags, _offsets(texts, stretch)):
                        if t == INSIDE:
                            new[-1] = (new[-1][0], 3, end)
                        elif t == BEGIN:
                            new.append((start, 3, end))
                    known += [s for s in new if all(s[2] <= k[0] or k[2] <= s[0] for k in known)]
            secrets = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(secrets, kind)], names=["row", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    schema = rows.select("row", none.alias("secrets")).schema
    return rows.select("row", "text").mapInArrow(searched, schema)


def secret_report(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all secrets as ``kind:start:end``, joined by commas; ``base_sha256`` is of the
    same list without what only the tagger found.
    """
    found = find_secrets(documents.select(F.struct("doc_id").alias("row"), "text"), tagger)

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    return found.select("row.doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def scan_stored_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every stored document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return secret_report(documents, learn_tagger(with_other_forms(labelled_stretches(sample_for_tagger(documents)))))
