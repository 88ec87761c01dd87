"""Token ids of one tokenizer matched with those of another over the same bytes.

Places in a text where tokens of both end are found by looking up the ends of one in a dictionary
of the other's. They cut the text into groups, and inside a group tokens are linked where their
bytes overlap. Both tokenizers start anew at a blank between two words, so each distinct stretch
between such blanks is encoded once.

How often two ids are linked is counted over all texts. The counts of common pairs are then taken
to the texts; links of all other pairs, which are too many to send but none of which is frequent,
are taken to their counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tessera.llm.pieces import MODEL_FILE
from tessera.llm.scratch import stored
from tessera.llm.token_files import TOKENIZER_FILE
from tessera.llm.words import Encoder, Texts, gathered, per_text, slices

MARK = "▁"
#: Counts of at most so many pairs are sent to every task.
COMMON_PAIRS = 1_000_000
#: Texts are matched in slices of about so many bytes: ids, ends, names and links take some hundred times as much.
MATCHED_BYTES = 500_000
#: Rows of which a task holds copies at once.
MATCHED_ROWS = 1000


class Ids(NamedTuple):
    """The ids of a slice's texts side by side, the end of each in the slice's bytes, and how many each text has."""

    ids: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray


class Vocabulary:
    """What a tokenizer's ids stand for, and how they look in a list of groups."""

    def __init__(self, surface: Sequence[bytes], encode: Callable[[list[str]], list[list[int]]], closing: str):
        self.encoder = Encoder(encode)
        self.lengths = np.array([len(s) for s in surface])
        self.data = np.frombuffer(b"".join(surface), np.uint8)
        #: Decimal ids, followed by a comma or by the sign that closes the group.
        self.names = np.array([[f"{k}{sign}".encode() for k in range(len(surface))] for sign in (",", closing)])

    def ids(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> Ids:
        ids, n = self.encoder(texts.data, start, end)
        sizes = per_text(np.searchsorted(texts.offsets, start, "right") - 1, n, len(texts.offsets) - 1)
        return Ids(ids, np.cumsum(self.lengths[ids]), sizes)

    def broken(self, found: Ids, texts: Texts) -> np.ndarray:
        """Which texts the ids don't give back."""
        data, _ = gathered(self.data, self.lengths, found.ids)
        if np.array_equal(data, texts.data):
            return np.zeros(len(found.sizes), bool)
        ends = np.append(0, found.ends)[np.append(0, np.cumsum(found.sizes))]
        spans = zip(ends, ends[1:], texts.offsets, texts.offsets[1:])
        return np.array([not np.array_equal(data[a:b], texts.data[c:d]) for a, b, c, d in spans])


class Groups(NamedTuple):
    """Groups and links of a slice's texts; ``name_ends`` and ``link_ends`` say where each text's are."""

    n_groups: np.ndarray
    names: np.ndarray
    name_ends: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray


def match_ids(a: Ids, b: Ids, n_bytes: int, names_a: np.ndarray, names_b: np.ndarray) -> Groups:
    """Groups and links of two lists of ids for the same bytes.

    The dictionaries from ends to indexes are arrays with a place for each byte, so all texts of a
    slice are looked up at once.
    """
    index_a, index_b = np.zeros((2, n_bytes + 1), np.int64)  # ids up to an end; 0: none ends there
    index_a[a.ends] = np.arange(1, len(a.ids) + 1)
    index_b[b.ends] = np.arange(1, len(b.ids) + 1)
    common = b.ends[index_a[b.ends] > 0]
    cut_a, cut_b = np.append(0, index_a[common]), np.append(0, index_b[common])

    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[cut_a[1:] - 1] = last_b[cut_b[1:] - 1] = 1
    names = np.empty(len(a.ids) + len(b.ids), max(names_a.dtype, names_b.dtype))
    names[np.arange(len(a.ids)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = names_a[last_a, a.ids]
    names[np.arange(len(b.ids)) + np.repeat(cut_a[1:], np.diff(cut_b))] = names_b[last_b, b.ids]

    # Of two linked tokens one ends first, or both end a group: each end of either closes one link.
    ends = np.flatnonzero((index_a > 0) | (index_b > 0))
    token_a, token_b = (np.cumsum(index > 0)[ends - 1] for index in (index_a, index_b))
    links = a.ids[token_a].astype(np.int64) << 32 | b.ids[token_b]

    text_a, text_b = np.append(0, np.cumsum(a.sizes)), np.append(0, np.cumsum(b.sizes))
    text_ends = np.append(0, a.ends)[text_a]
    return Groups(np.diff(np.searchsorted(common, text_ends, "right")), names, text_a + text_b, links, np.searchsorted(ends, text_ends, "right"))


class Matcher:
    """Matches texts, with a blank before them, by a byte-level and a SentencePiece tokenizer."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first, second = Tokenizer.from_str(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
        first.encode_special_tokens = True  # their names in a text are plain text
        byte_of = _byte_characters()
        names = [first.id_to_token(k) or "" for k in range(first.get_vocab_size())]
        surface = [bytes(byte_of[c] for c in name) if set(name) <= byte_of.keys() else name.encode() for name in names]
        self.a = Vocabulary(surface, lambda new: [e.ids for e in first.encode_batch_fast(new, add_special_tokens=False)], "|")
        names = second.id_to_piece(list(range(second.vocab_size())))
        surface = [bytes([int(name[3:5], 16)]) if second.is_byte(k) else name.replace(MARK, " ").encode() for k, name in enumerate(names)]
        # The second tokenizer adds the blank before a text itself.
        self.b = Vocabulary(surface, lambda new: second.encode([text[1:] for text in new], num_threads=1), ";")
        #: Whether no piece goes on over the blank after a word.
        self.cuts = not any(re.search(f"[^{MARK}]{MARK}", name) for name in names)

    def _starts(self, texts: Texts) -> np.ndarray:
        """The first byte of each stretch: of texts, and blanks between two visible ASCII characters."""
        start = np.zeros(len(texts.data), bool)
        if self.cuts:
            visible = (texts.data > 0x20) & (texts.data < 0x7F)
            start[1:-1] = (texts.data[1:-1] == 0x20) & visible[:-2] & visible[2:]
        start[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        return np.flatnonzero(start)

    def __call__(self, texts: Texts) -> tuple[Ids, Ids, Groups]:
        """The ids of each text that isn't empty, and how they match; none where one can't give its bytes back."""
        start = self._starts(texts)
        end = np.append(start[1:], len(texts.data))
        a, b = self.a.ids(texts, start, end), self.b.ids(texts, start, end)
        broken = self.a.broken(a, texts) | self.b.broken(b, texts)
        if broken.any():
            sizes = np.diff(texts.offsets)
            whole = texts.data[np.repeat(~broken, sizes)]
            return self(Texts(texts.first, whole, np.append(0, np.cumsum(np.where(broken, 0, sizes)))))
        return a, b, match_ids(a, b, len(texts.data), self.a.names, self.b.names)


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves, and the other bytes, in order, for the
    characters from U+0100 on.
    """
    alone = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [k for k in range(256) if k not in alone]
    return {chr(k): k for k in alone} | {chr(256 + n): k for n, k in enumerate(others)}


def match_texts(documents: DataFrame, tokenizer_file: str | Path, model_file: str | Path, digests: bool = False) -> DataFrame:
    """Groups and links of every text: ``doc_id, n_a, n_b, n_groups, n_links, groups, linked_a, linked_b, times``.

    ``groups`` are the ids as text, ``a1,a2|b1;a3|b2,b3``; with ``digests`` there is
    ``groups_sha256`` in its place, empty without tokens. ``linked_a`` and ``linked_b`` hold the
    distinct pairs of linked ids, and ``times`` how often each is linked.

    A text is read with a blank before it. Null and empty texts, and those whose bytes one of the
    tokenizers doesn't give back, have no tokens. Repeated rows have a row each.
    """
    context = documents.sparkSession.sparkContext
    files = context.broadcast((Path(tokenizer_file).read_text(), Path(model_file).read_bytes()))
    last = "groups_sha256" if digests else "groups"
    none = [F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [F.array().cast(f"array<{kind}>").alias(c) for c, kind in (("linked_a", "int"), ("linked_b", "int"), ("times", "long"))]
    schema = documents.select("doc_id", *none, F.lit("").alias(last), *lists).schema
    arrow_schema = to_arrow_schema(schema)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*files.value)
        for batch in (whole.slice(k, MATCHED_ROWS) for whole in batches for k in range(0, len(whole), MATCHED_ROWS)):
            text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            blank = pc.if_else(pc.equal(text, ""), "", " ").cast(pa.large_string())
            for texts in slices(pc.binary_join_element_wise(blank, text, pa.scalar("", pa.large_string())), MATCHED_BYTES):
                a, b, found = matcher(texts)
                spans = [found.names[i:j].tobytes().translate(None, b"\0")[:-1] for i, j in zip(found.name_ends, found.name_ends[1:])]
                pairs = [np.unique(found.links[i:j], return_counts=True) for i, j in zip(found.link_ends, found.link_ends[1:])]
                ends = pa.array(np.append(0, np.cumsum([len(pair) for pair, _ in pairs])), pa.int32())
                pair = np.concatenate([pair for pair, _ in pairs])
                columns = [
                    batch.column("doc_id").slice(texts.first, len(spans)),
                    *[pa.array(n, pa.int64()) for n in (a.sizes, b.sizes, found.n_groups, np.diff(found.link_ends))],
                    pa.array([hashlib.sha256(x).hexdigest() if digests and x else x.decode() for x in spans], pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array((pair >> 32).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array((pair & 0xFFFFFFFF).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([n for _, n in pairs]), pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return documents.select("doc_id", "text").mapInArrow(matched, schema)


def pair_counts(matches: DataFrame) -> DataFrame:
    """How often two ids are linked in all texts: ``a, b, links``, and whether no id has more links with ``b`` (``best``)."""
    pairs = matches.select(F.inline(F.arrays_zip("linked_a", "linked_b", "times"))).toDF("a", "b", "times")
    counted = pairs.groupBy("a", "b").agg(F.sum("times").alias("links"))
    return counted.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _common(counts: DataFrame, most: int) -> DataFrame:
    """The pairs with the most links: as many powers of two as hold at most ``most`` pairs."""
    power = F.length(F.bin("links"))
    sizes = counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    fitting = [r["power"] for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= most]
    return counts.where(power >= min(fitting, default=65))


def align_tokenizers(
    documents: DataFrame, tokenizer_file: str | Path, model_file: str | Path, digests: bool = False, common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Per text how its ids of both tokenizers match, and how usual its links are.

    ``doc_id, n_a, n_b, n_groups, n_links`` and ``groups`` or ``groups_sha256`` are those of
    :func:`match_texts`. ``count_sum`` adds up, over all links of the text, how often their two ids
    are linked in all texts; ``n_best`` are the links for whose second id no other first id has more.
    """
    matches = stored(match_texts(documents, tokenizer_file, model_file, digests), "matched-ids")
    counts = stored(pair_counts(matches), "linked-ids")
    known = _common(counts, common_pairs).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "links", "best")
    known = known.orderBy("pair").toPandas()
    common = matches.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "links", "best")])

    plain = [c for c in matches.columns if c not in ("linked_a", "linked_b", "times")]
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")]
    schema = matches.select(*plain, *zeros, "linked_a", "linked_b", "times").schema
    arrow_schema = to_arrow_schema(schema)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = common.value
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("linked_a", "linked_b", "times"))
            ends = np.append(0, np.cumsum(batch.column("times").value_lengths().to_numpy(zero_copy_only=False)))
            pair = a.astype(np.int64) << 32 | b
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            found = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            place, weight = place[found], np.zeros((2, len(pair)), np.int64)
            weight[:, found] = times[found] * best[place], times[found] * links[place]
            sums = np.diff(np.append(np.zeros((2, 1), np.int64), np.cumsum(weight, axis=1), axis=1)[:, ends])
            left = pa.array(np.append(0, np.cumsum(~found))[ends], pa.int32())
            rest = [pa.ListArray.from_arrays(left, pa.array(x[~found])) for x in (a, b, times)]
            columns = [*[batch.column(c) for c in plain], *map(pa.array, sums), *rest]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    rows = stored(matches.mapInArrow(weighed, schema).withColumn("row", F.monotonically_increasing_id()), "weighed-ids")
    rest = rows.select("row", F.inline(F.arrays_zip("linked_a", "linked_b", "times"))).toDF("row", "a", "b", "times")
    others = rest.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("other_best"),
        F.sum(F.col("times") * F.col("links")).alias("other_sum"),
    )
    return rows.join(others, "row", "left").select(
        *plain,
        (F.col("n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"),
    )


def align_stored_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Matches all stored documents by the two tokenizers in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_tokenizers(documents, folder / TOKENIZER_FILE, folder / MODEL_FILE, digests=True)
