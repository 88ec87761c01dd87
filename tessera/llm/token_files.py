"""Files of token ids: documents in order of id, compressed in blocks that stand alone.

Ids are coded by an adaptive range coder. Three predictions are made of each id: the one that
last followed the two ids before it, the one that last followed the id before it, and any id of
the block as often as it was seen. Their weights are counts of how often each was right, kept
apart by how well the first one did lately. A block starts from nothing and has a checksum, so
any block can be read, checked or lost without the others. Blocks of a chunk are coded side by
side: each step of the loop codes one id of every block.

A file is Parquet with a row per chunk: its documents' ids and sizes, and its blocks' bytes,
sizes and checksums. Files, and the chunks in them, are in ascending order of document id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from tokenizers import Tokenizer

from tessera.llm.words import Encoder, Texts, per_text, slices
from tessera.session import shared_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 8192
CHUNK_BLOCKS = 1024
_COUNTED = 1024  # ids between two recounts of what the block has seen
_SLOTS = 4096  # for what followed one id, and as many for two
_RUN_SPANS = 200  # tokenized as one text at most
_LOOKED_UP = 16  # blocks whose ids are looked up together
_NONE = 0xFFFF  # no id
_ID_BITS = np.uint64(16)
_LOW = np.uint64((1 << 32) - 1)

FIRST, SECOND, SEEN, NEW = range(4)

_LETTER, _SIGN = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~",
))


class _Coder:
    """Range coding of one symbol for many blocks at once: 48 bits at a time, 16 go out or come in."""

    def __init__(self, blocks: int, data: list[np.ndarray] | None = None):
        self.range = np.full(blocks, (1 << 48) - 1, np.uint64)
        self.value = np.zeros(blocks, np.uint64)  # low end of the range, or how far the data are above it
        self.at = np.zeros(blocks, np.int64)
        self.reads = data is not None
        if data is None:
            self.words = np.zeros((blocks, 2 * BLOCK_IDS + 4), np.uint32)
            return
        self.words = np.zeros((blocks, max(map(len, data)) + 3), np.uint32)
        for k, words in enumerate(data):
            self.words[k, : len(words)] = words
        for _ in range(3):
            self.value = self.value << _ID_BITS | self.words[:, self.at[0]]
            self.at += 1

    def place(self, blocks: np.ndarray | slice, total: np.ndarray) -> np.ndarray:
        """Where in ``total`` the next symbol of each block lies; :meth:`code` must follow for the same blocks."""
        self.part = self.range[blocks] // total
        return np.minimum(self.value[blocks] // self.part, total - np.uint64(1))

    def code(self, blocks: np.ndarray | slice, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        """Narrows each block's range to ``size`` parts of ``total`` from ``start`` on."""
        part = self.part if self.reads else self.range[blocks] // total
        value, width = self.value[blocks], part * size
        if self.reads:
            value = value - start * part
        else:
            value = value + start * part
            over = np.flatnonzero(value >> np.uint64(48))
            if len(over):
                own = over if isinstance(blocks, slice) else blocks[over]
                self.words[own, self.at[own] - 1] += 1  # carried on when the block is done
                value[over] &= np.uint64((1 << 48) - 1)
        short = np.flatnonzero(width <= _LOW)
        if len(short):
            own = short if isinstance(blocks, slice) else blocks[short]
            if self.reads:
                value[short] = value[short] << _ID_BITS | self.words[own, self.at[own]]
            else:
                self.words[own, self.at[own]] = value[short] >> np.uint64(32)
                value[short] = (value[short] & _LOW) << _ID_BITS
            width[short] <<= _ID_BITS
            self.at[own] += 1
        self.value[blocks], self.range[blocks] = value, width

    def finished(self) -> list[bytes]:
        """Each block's bytes."""
        rows = np.arange(len(self.at))
        for shift in (32, 16, 0):
            self.words[rows, self.at] = self.value >> np.uint64(shift) & np.uint64(0xFFFF)
            self.at += 1
        while (over := self.words >> 16).any():
            self.words &= 0xFFFF
            self.words[:, :-1] += over[:, 1:]
        return [row[:n].astype("<u2").tobytes() for row, n in zip(self.words, self.at)]


class _Seen(NamedTuple):
    """The first ids of each block in ascending order, side by side; each place has its id's first place and number."""

    ids: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _count_seen(ids: np.ndarray) -> _Seen:
    """Counts ``ids``, a column for each block."""
    ordered = np.array(ids.T, order="C")
    ordered.sort(axis=1)
    new = np.ones(ordered.shape, bool)
    np.not_equal(ordered[:, 1:], ordered[:, :-1], out=new[:, 1:])
    begin = np.flatnonzero(new)
    size = np.diff(begin, append=ordered.size)
    start = np.repeat((begin % len(ids)).astype(np.uint16), size)
    return _Seen(ordered.reshape(-1), start, np.repeat(size.astype(np.uint16), size))


def _find_seen(ids: np.ndarray, seen: _Seen, n_seen: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and number in ``seen`` of each of ``ids``, a column for each block; the number is 0 if it isn't there."""
    start, size = np.empty(ids.shape, np.uint16), np.empty(ids.shape, np.uint16)
    known = np.zeros(_LOOKED_UP * _NONE, np.uint16)  # few blocks at a time, so that it stays in the processor's cache
    for first in range(0, ids.shape[1], _LOOKED_UP):
        own = np.ascontiguousarray(ids[:, first : first + _LOOKED_UP].T)
        row = np.arange(len(own))[:, None]
        there = slice(first * n_seen, (first + len(own)) * n_seen)
        seen_ids, seen_start, seen_size = (x[there] for x in seen)
        known[(row * _NONE + seen_ids.reshape(len(own), n_seen)).reshape(-1)] = seen_start
        begin = known.take(row * _NONE + own)
        at = row * n_seen + begin
        start[:, first : first + _LOOKED_UP] = begin.T
        size[:, first : first + _LOOKED_UP] = np.where(seen_ids.take(at) == own, seen_size.take(at), 0).T
    return start, size


def _run(coder: _Coder, ids: np.ndarray, sizes: np.ndarray) -> None:
    """Codes ``ids``, a column for each block, or fills them in; longer blocks come first."""
    blocks, longest = len(sizes), int(sizes.max(initial=0))
    # Tables lie flat, a stretch for each block, as single places are found faster so.
    after_one = np.full(blocks * _SLOTS, _NONE, np.int32)
    after_two = np.full(blocks * _SLOTS, _NONE, np.int32)  # and, from bit 16 on, how often it was right, up to 3
    weights = np.tile(np.array([6, 3, 6, 3]), blocks * 5)
    counted = [0, *(at for at in (64, 256, *range(_COUNTED, longest, _COUNTED)) if at < longest), longest]
    block = np.arange(blocks)
    one, two = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    for n_seen, until in zip(counted, counted[1:]):
        seen = _count_seen(ids[:n_seen]) if n_seen else None
        if not coder.reads:
            coming = ids[n_seen:until]
            starts, numbers = _find_seen(coming, seen, n_seen) if seen else (coming, np.zeros(coming.shape, np.uint16))
        for at in range(n_seen, until):
            n = int(np.searchsorted(-sizes, -at, "left"))
            every = slice(0, n)
            if n < len(block):
                block, one, two = block[:n], one[:n], two[:n]
            slot_one = block * _SLOTS + (one & _SLOTS - 1)
            slot_two = block * _SLOTS + (one * 40503 + two * 30011 >> 4 & _SLOTS - 1)
            guess_one, known_two = after_one.take(slot_one), after_two.take(slot_two)
            guess_two, trust = known_two & _NONE, known_two >> 16
            state = np.where(guess_two == _NONE, 4, trust)
            weight = (block * 5 + state) * 4
            ends = np.empty((5, n), np.int64)  # where each way begins, and the last one ends
            ends[0] = 0
            for way in range(4):
                np.add(ends[way], weights.take(weight + way), out=ends[way + 1])
            total = ends[4].view(np.uint64)
            if coder.reads:
                place = coder.place(every, total).view(np.int64)
                way = (place >= ends[1]).astype(np.int64) + (place >= ends[2]) + (place >= ends[3])
                now = np.where(way == FIRST, guess_two, guess_one)
            else:
                now, number = ids[at, :n].astype(np.int32), numbers[at - n_seen, :n]
                way = np.where(guess_one == now, SECOND, np.where(number > 0, SEEN, NEW))
                way[guess_two == now] = FIRST
            start = ends.take(way * n + block)
            size = ends.take(way * n + (block + n)) - start
            coder.code(every, start.view(np.uint64), size.view(np.uint64), total)
            own = np.flatnonzero(way >= SEEN)
            if len(own):
                new = way.take(own) == NEW
                whole = np.where(new, _NONE, n_seen).view(np.uint64)
                if coder.reads:
                    place = coder.place(own, whole).view(np.int64)
                    begin, count, found = place, 1, place
                    if seen:
                        there = own * n_seen + np.where(new, 0, place)
                        begin, count, found = (np.where(new, x, y.take(there)) for x, y in ((place, seen.start), (1, seen.size), (place, seen.ids)))
                    now[own] = found
                else:
                    begin = np.where(new, now.take(own), starts[at - n_seen].take(own))
                    count = np.where(new, 1, number.take(own))
                coder.code(own, np.asarray(begin, np.uint64), np.asarray(count, np.uint64), whole)
            if coder.reads:
                ids[at, :n] = now
            grown = size + 24
            weights[weight + way] = grown
            for full in weight[grown > 6000]:
                weights[full : full + 4] = weights[full : full + 4] // 2 + 1
            after_two[slot_two] = np.where(guess_two == now, now | np.minimum(trust + 1, 3) << 16, now)
            after_one[slot_one] = now
            one, two = now.astype(np.int64), one


def compress(ids: np.ndarray) -> list[bytes]:
    """Blocks of :data:`BLOCK_IDS` ids, which must be below 65,535; the last may be shorter."""
    blocks = -(-len(ids) // BLOCK_IDS)
    if not blocks:
        return []
    if ids.max() >= _NONE:
        raise ValueError(f"Ids of {_NONE} and above have no place in this format")
    sizes = np.full(blocks, BLOCK_IDS)
    sizes[-1] = len(ids) - BLOCK_IDS * (blocks - 1)
    table = np.zeros((blocks, BLOCK_IDS), np.uint16)
    table.reshape(-1)[: len(ids)] = ids
    coder = _Coder(blocks)
    _run(coder, np.ascontiguousarray(table.T), sizes)
    return coder.finished()


def decompress(blocks: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of blocks that :func:`compress` made of ``n_ids`` ids."""
    if not blocks:
        return np.zeros(0, np.uint16)
    sizes = np.full(len(blocks), BLOCK_IDS)
    sizes[-1] = n_ids - BLOCK_IDS * (len(blocks) - 1)
    table = np.zeros((BLOCK_IDS, len(blocks)), np.uint16)
    _run(_Coder(len(blocks), [np.frombuffer(b, "<u2") for b in blocks]), table, sizes)
    return table.T.reshape(-1)[:n_ids]


def _word_starts(texts: Texts, markers: re.Pattern[bytes]) -> np.ndarray:
    """First bytes of stretches that the tokenizer splits as it splits the whole text.

    It always starts anew at a single blank between two characters that aren't blank, after a
    single line break, and at a sign after a letter, but for an apostrophe. ``markers`` matches the
    names of special tokens, which have ids of their own and stay whole.
    """
    data = texts.data
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | ((data >= 0x1C) & (data <= 0x1F))
    cut = data == 0x20
    lead = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))  # may begin a blank beyond ASCII
    cut[:1], cut[-1:] = False, False
    cut[1:] &= ~blank[:-1]
    cut[:-1] &= ~(blank | lead)[1:]
    cut[2:] &= ~(lead[:-2] & (data[1:-1] >= 0x80))
    cut[3:] &= ~(lead[:-3] & (data[1:-2] >= 0x80) & (data[2:-1] >= 0x80))
    solid = ~blank & (data < 0x80)
    cut[2:] |= (data[1:-1] == 0x0A) & solid[:-2] & solid[2:]
    cut[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    for marker in markers.finditer(data.tobytes()):
        cut[marker.start() + 1 : marker.end()] = False
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


class _SpanTokenizer:
    """Ids of single spans. Words after a blank are tokenized in runs, as each text given to the tokenizer has its cost."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character stands for a byte
        for special, token in tokenizer.get_added_tokens_decoder().items():
            self.n_bytes[special] = len(token.content.encode())

    def __call__(self, spans: list[str]) -> list[list[int]]:
        runs, open_ended = [], False
        for span in spans:
            # The tokenizer always starts anew at a single blank between two characters that aren't blank.
            if open_ended and span[0] == " " and not span[1:2].isspace() and len(runs[-1]) < _RUN_SPANS:
                runs[-1].append(span)
            else:
                runs.append([span])
            open_ended = not span[-1].isspace()
        ids = list(chain.from_iterable(self._encoded(["".join(run) for run in runs])))
        span_ends, id_ends = np.cumsum([len(span.encode()) for span in spans]), np.cumsum(self.n_bytes[ids])
        ends = np.searchsorted(id_ends, span_ends, "right")
        if not ids or not (ends.all() and (id_ends[ends - 1] == span_ends).all()):
            return self._encoded(spans)  # this tokenizer adds bytes to its texts, or leaves some out
        ends = ends.tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def encode_slice(texts: Texts, encoder: Encoder, markers: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a slice's texts, each with :data:`END_ID` after it, and how many each has."""
    start = _word_starts(texts, markers)
    ids, n = encoder(texts.data, start, np.append(start[1:], len(texts.data)))
    sizes = per_text(np.searchsorted(texts.offsets, start, "right") - 1, n, len(texts.offsets) - 1)
    return np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1


def write_token_files(documents: DataFrame, tokenizer_file: str | Path, path: str) -> None:
    """Writes the ids of ``doc_id, text`` to new files in ``path``, in ascending order of ``doc_id``.

    Null texts are empty and have only the end id. The name of a special token in a text has that
    token's id, as the tokenizer has it by default. Rows that repeat an id are ordered by text.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(model.value)
        names = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        markers = re.compile(b"|".join(map(re.escape, names)) or b"(?!)")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(_SpanTokenizer(tokenizer))
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        chunk = n_held = 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            blocks = compress(ids)
            row = {
                "chunk": chunk,
                "n_ids": len(ids),
                "doc_ids": pa.concat_arrays([x[0] for x in held]).to_pylist(),
                "sizes": np.concatenate([x[2] for x in held]),
                "blocks": blocks,
                "checksums": [zlib.crc32(b) for b in blocks],
            }
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, sizes = encode_slice(texts, encoder, markers)
                held.append((batch.column("doc_id").slice(texts.first, len(sizes)), ids, sizes))
                n_held += len(ids)
                if n_held >= BLOCK_IDS * CHUNK_BLOCKS:
                    yield packed()
                    held, n_held, chunk = [], 0, chunk + 1
        if held:
            yield packed()

    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("blocks", T.ArrayType(T.BinaryType())),
            T.StructField("checksums", T.ArrayType(T.LongType())),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, schema).select(F.spark_partition_id().alias("file"), "*").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in the files.

    ``start`` counts the ids of all documents before it. With ``checksums`` there is, in place of
    ``ids``, the column ``ids_crc32``, of the ids as little-endian 32-bit integers. A block whose checksum is wrong, or
    that doesn't hold what it should, raises an error.
    """
    files = spark.read.parquet(path)
    per_file = files.groupBy("file").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_file = per_file.select("file", earlier.alias("before_file"))
    in_file = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = files.select("file", "chunk", F.coalesce(F.sum("n_ids").over(in_file), F.lit(0)).alias("before_chunk"))
    starts = before_chunk.join(before_file, "file").select("file", "chunk", (F.col("before_file") + F.col("before_chunk")).alias("begin"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for block, checksum in zip(row["blocks"], row["checksums"]):
                    if zlib.crc32(block) != checksum:
                        raise ValueError(f"Damaged block in file {row['file']}, chunk {row['chunk']}")
                ids = decompress(row["blocks"], row["n_ids"]).astype(np.int32)
                ends = np.append(0, np.cumsum(row["sizes"]))
                n = len(row["sizes"])
                columns = [
                    pa.array(np.full(n, row["file"]), pa.int32()),
                    pa.array(np.full(n, row["chunk"]), pa.int64()),
                    pa.array(row["doc_ids"], id_type),
                    pa.array(ends[:-1], pa.int64()),
                    pa.array(row["sizes"], pa.int64()),
                ]
                if checksums:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    columns.append(pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64()))
                else:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(columns, names=["file", "chunk", "doc_id", "within", "n_tokens", last])

    last = "ids_crc32" if checksums else "ids"
    id_field = files.schema["doc_ids"].dataType.elementType
    id_type = to_arrow_type(id_field)
    schema = f"file int, chunk long, doc_id {id_field.simpleString()}, within long, n_tokens long, {last} "
    schema += "long" if checksums else "array<int>"
    return files.mapInArrow(decoded, schema).join(starts, ["file", "chunk"]).select(
        "doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", last
    )


def tokenize_stored_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all stored documents to new files and reads checksums back from them.

    The tokenizer is in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
    """
    path = shared_work_dir(spark, "token-files")
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder / TOKENIZER_FILE, path)
    return read_token_files(spark, path, checksums=True)
