"""SentencePiece ids of texts, and texts of ids.

A text is cut into words, which carry a mark for the blank before them. The distinct new words of
a batch are sorted, so that they form a trie when read in order, and every prefix is solved once:
going down the trie, the best way to each place is kept, and the next word goes on from what it
shares with the last. Models of the BPE kind have no scores that add up along a path. There a
step from one piece to the next is allowed only if no merge would have joined across them, which
leaves one path to each place: the model's own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Encoder, Texts, gathered, per_text, slices

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_PAIRS = 300_000


class Pieces:
    """A BPE model with byte fallback: its pieces in order of merging, read from a model file's bytes."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = read.id_to_piece(list(range(read.vocab_size())))
        self.bytes = {int(name[3:5], 16): k for k, name in enumerate(names) if read.is_byte(k)}
        special = [read.is_byte(k) or read.is_control(k) or read.is_unknown(k) or read.is_unused(k) for k in range(len(names))]
        self.rank = {name: -read.get_score(k) for k, name in enumerate(names) if not special[k]}
        self.id = {name: k for k, name in enumerate(names) if not special[k]}
        #: What each id stands for; control ids for nothing.
        self.surface = [b"" if s else name.replace(MARK, " ").encode() for name, s in zip(names, special)]
        for byte, k in self.bytes.items():
            self.surface[k] = bytes([byte])
        #: Pairs of bytes that stand side by side in a piece, the first byte times 256 plus the second.
        self.joined = np.zeros(1 << 16, bool)
        for form in (MARK, " "):
            for name in self.rank:
                data = np.frombuffer(name.replace(MARK, form).encode(), np.uint8).astype(int)
                self.joined[data[:-1] * 256 + data[1:]] = True
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        #: Every ending of a piece, and whether it is itself a piece that merges can make.
        self.endings = {name[k:]: False for name in self.rank for k in range(len(name))}
        self.endings.update((name, self._halves(name) is not None) for name in self.rank)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; empty ones for a character, None if no merges do."""
        if piece not in self.halves:
            parts, last = list(piece), ("", "")
            while len(parts) > 1:
                joined = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                k = joined.index(min(joined))
                if joined[k] == np.inf:
                    break
                last = (parts[k], parts[k + 1])
                parts[k : k + 2] = ["".join(last)]
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts of ``piece`` that reach its left (0) or right (1) end, with the rank that takes each in."""
        if (piece, side) not in self.edges:
            out = [(piece, np.inf)]
            while halves := [h for h in self._halves(out[-1][0]) or () if h]:
                out.append((halves[side], self.rank[out[-1][0]]))
            self.edges[piece, side] = out
        return self.edges[piece, side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are when they stand side by side.

        What is no piece, like the start of a word, merges with nothing.
        """
        pair = (left, right)
        if pair not in self.apart:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            # Merges go by rank, of equal ones the first in the text.
            self.apart[pair] = left not in self.rank or not any(
                (rank := self.rank.get(a + b, np.inf)) < until_a and rank <= until_b and rank < np.inf
                for a, until_a in self._edge(left, 1)
                for b, until_b in self._edge(right, 0)
            )
        return self.apart[pair]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """The ids of each marked word."""
        out: list[list[int]] = [[] for _ in words]
        path: list[str] = [""]  # the last piece on the way to each place of the current word
        before, ending, known = "", self.endings.get, self.apart.get
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    whole = ending(piece)
                    if whole is None:  # no piece ends like this: a character that stands for its bytes
                        piece = word[end - 1]
                        break
                    if whole:
                        pair = path[start], piece
                        fits = known(pair)
                        if self.stay_apart(*pair) if fits is None else fits:
                            break
                path.append(piece)
            ids, end = [], len(word)
            while end:
                piece = path[end]
                ids += [self.id[piece]] if piece in self.id else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            out[k], before = ids[::-1], word
        return out


def encode_slice(texts: Texts, encoder: Encoder, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a slice's texts, side by side, and how many each text has.

    Words end where no piece has the two characters side by side (see :attr:`Pieces.joined`).
    """
    sizes = np.diff(texts.offsets)
    filled = np.flatnonzero(sizes)
    begins = texts.offsets[filled]
    data = np.insert(texts.data, begins, 0x20)  # a text starts like a word after a blank
    begins = begins + np.arange(len(filled))
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    starts[begins] = True
    start = np.flatnonzero(starts)
    ids, n = encoder(data, start, np.append(start[1:], len(data)))
    text = filled[np.searchsorted(begins, start, "right") - 1]
    return ids, per_text(text, n, len(sizes))


def decode(ids: np.ndarray, sizes: np.ndarray, surface: Sequence[bytes]) -> pa.Array:
    """The texts of ids that stand side by side, ``sizes`` for each text; broken characters are replaced."""
    lengths = np.array([len(s) for s in surface])
    data, n = gathered(np.frombuffer(b"".join(surface), np.uint8), lengths, ids)
    ends = np.append(0, np.cumsum(n))[np.append(0, np.cumsum(sizes))]
    raw = data.tobytes()
    return pa.array([raw[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])], pa.string())


def encode_texts(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Per document: ``doc_id, n_ids, ids, decoded`` (the text that the ids give back).

    The ids are those that the ``sentencepiece`` library gives for the model, which must be of
    the BPE kind with byte fallback, without normalisation and with a blank added in front.
    Null and empty texts have no ids and decode to an empty text. The mark U+2581 decodes as a
    blank. Repeated rows have a row each; other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        encoder = Encoder(lambda words: pieces.encode_words([w.replace(" ", MARK) for w in words]))
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, sizes = encode_slice(texts, encoder, pieces.joined)
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                columns = [
                    batch.column("doc_id").slice(texts.first, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32))),
                    decode(ids, sizes, pieces.surface),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "ids", "decoded"])

    none = [F.lit(0).cast("long").alias("n_ids"), F.array().cast("array<int>").alias("ids"), F.lit("").alias("decoded")]
    return documents.select("doc_id", "text").mapInArrow(encoded, documents.select("doc_id", *none).schema)


def encode_stored_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ids of every stored document, with a model in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder / MODEL_FILE)
