"""Ids of two tokenizers matched over the same bytes, against plain dictionaries and loops."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.words import Encoder

# Made up: odd, repeated, empty, null and long texts, and texts that one tokenizer can't give back.
TEXTS = [
    None, "", " ", "  two blanks  ", "plain words, and more of them", "plain words, and more of them", "naïve café déjà-vu",
    "漢字かな交じり文 😀😀 x", "a▁b", "▁", "<|endoftext|> </s> <s>", "tab\tand\nlines\r\n\n end ", "x" * 3000,
    "unbelievably antidisestablishmentarian " * 300, "\x00\x01 zero", "nb sp  wide", "é combining", "1234567890 12 3.14",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.TOKENIZER_FILE), os.path.join(folder, alignment.MODEL_FILE)


def tokens(text, files):
    """Ids and bytes of both tokenizers for the whole text at once."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    encoded = first.encode(" " + text, add_special_tokens=False)
    byte_of = alignment._byte_characters()
    a = [(k, bytes(byte_of[c] for c in first.id_to_token(k))) for k in encoded.ids]
    b = []
    for k in second.encode(text):
        piece = second.id_to_piece(k)
        b.append((k, bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()))
    return a, b


def expected(texts, files):
    rows, all_links = [], Counter()
    for text in texts:
        a, b = tokens(text or "", files) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        placed = []
        for side in (a, b):
            at, out = 0, []
            for k, piece in side:
                out.append((k, at, at + len(piece)))
                at += len(piece)
            placed.append(out)
        common = sorted({e for _, _, e in placed[0]} & {e for _, _, e in placed[1]})
        groups, begin = [], 0
        for end in common:
            groups.append("|".join(",".join(str(k) for k, s, e in side if begin <= s and e <= end) for side in placed))
            begin = end
        links = [(i, j) for i, s, e in placed[0] for j, u, v in placed[1] if s < v and u < e]
        all_links.update(links)
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (i, j), n in all_links.items():
        best[j] = max(best[j], n)
    return [
        (n_a, n_b, n_groups, len(links), groups, sum(all_links[x] == best[x[1]] for x in links), sum(all_links[x] for x in links))
        for n_a, n_b, n_groups, links, groups in rows
    ]


@pytest.mark.parametrize("common_pairs", [1_000_000, 40, 0])
def test_groups_links_and_their_counts(spark, files, common_pairs):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(documents, *files, common_pairs=common_pairs).collect()}
    assert [got[k] for k in range(len(TEXTS))] == expected(TEXTS, files)


def test_digests_repeated_rows_and_an_empty_table(spark, files):
    documents = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, None)], "doc_id long, text string")
    rows = alignment.align_tokenizers(documents, *files, digests=True)
    want = hashlib.sha256(expected(["some text"], files)[0][4].encode()).hexdigest()
    assert Counter((r.doc_id, r.groups_sha256) for r in rows.collect()) == {(1, want): 2, (None, ""): 1}
    assert alignment.align_tokenizers(documents.limit(0), *files).count() == 0


def test_a_tokenizer_gets_few_new_spans_at_once():
    words = [f"w{k}" for k in range(10_000)]
    given = []

    def encode(new):
        given.append(len(new))
        return [[int(word[1:])] * (int(word[1:]) % 3) for word in new]

    ends = np.cumsum([len(word) for word in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ids, sizes = Encoder(encode)(data, np.append(0, ends[:-1]), ends)
    assert ids.tolist() == [k for k in range(10_000) for _ in range(k % 3)]
    assert sizes.tolist() == [k % 3 for k in range(10_000)]
    assert sum(given) == 10_000 and max(given) <= 5000
