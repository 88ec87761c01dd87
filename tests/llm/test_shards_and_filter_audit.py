"""Shards of equal length in random order, and filters counted in every order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import filter_audit, shards

# Made up: odd, repeated, empty, null and long texts.
TEXTS = [None, "", "", "one two", "one two", "Ä漢 x\x0by", "w " * 150, "A B C " * 50, "$ " + " ".join(map(str, range(120)))] * 3
TEXTS += [" ".join(f"word{k * n}" for k in range(150)) + "!" for n in range(1, 8)] + ["x" * 200_000]


@pytest.fixture(scope="module")
def documents(spark):
    """Repeated ids, a null id, and columns named like those that operators make."""
    rows = [(k % 29, text, ["en", "de", None, ""][k % 4], "old", k) for k, text in enumerate(TEXTS)] + [(None, "one two", "en", "old", -1)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, row long").repartition(4)


def test_shards_hold_every_row_once(spark, documents):
    dealt = shards.shuffle_into_shards(documents, 5)
    assert dealt.columns == ["doc_id", "text", "lang", "row", "shard", "slot"]
    rows = dealt.collect()
    assert Counter((r.doc_id, r.text, r.lang, r["row"]) for r in rows) == Counter(
        (r.doc_id, r.text, r.lang, r["row"]) for r in documents.collect()
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert shards.shuffle_into_shards(documents.limit(0), 5).count() == 0


def test_a_few_rows_fill_the_first_shards(spark):
    rows = shards.shuffle_into_shards(spark.range(3).repartition(2), 24).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (1, 0), (2, 0)]


def test_the_order_has_nothing_left_of_the_old_one(spark):
    n = 4000
    orders = []
    for seed in (1, 2):
        dealt = shards.shuffle_into_shards(spark.range(0, n, 1, 4), 3, seed)
        orders.append(np.array([r.id for r in dealt.orderBy("shard", "slot").collect()]))
        assert abs(np.corrcoef(orders[-1], np.arange(n))[0, 1]) < 5 / n**0.5
        assert (np.abs(np.diff(orders[-1])) == 1).sum() < 15  # 2 expected
    assert (orders[0] == orders[1]).sum() < 10  # 1 expected


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for wanted, others, taken in [(5, 7, 6), (300, 5000, 900), (1, 0, 1), (4, 4, 8), (0, 9, 3)]:
        total = wanted + others
        found = np.array([shards.drawn(rng, wanted, others, taken) for _ in range(4000)])
        mean = taken * wanted / total
        variance = mean * others / total * (total - taken) / max(total - 1, 1)
        assert abs(found.mean() - mean) <= 5 * (variance / 4000) ** 0.5 + 1e-9
        assert abs(found.var() - variance) <= 0.15 * variance + 1e-9
    assert abs(shards.drawn(rng, 10**11, 10**11, 10**10) - 5 * 10**9) < 10**6
    sources = [0, 5, 1000, 3, 77]
    matrix = shards.row_counts(sources, 7, rng)
    assert matrix.sum(axis=1).tolist() == sources and set(matrix.sum(axis=0).tolist()) == {155}


def test_every_order_of_filters(spark, documents):
    """Against filters applied one after another to all rows."""
    labels = spark.createDataFrame(
        [(k, int(k % 3 == 0), int(k % 5 == 0)) for k in range(25)] + [(4, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int"
    )
    first = {}
    for r in documents.where(F.col("doc_id").isNotNull()).collect():
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    rows = defaultdict(list)
    for r in documents.collect():
        text = r.text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(found) < 100,
            "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": r.doc_id is not None and r.doc_id > first[text],
        }
        good, toxic = r.doc_id in {*range(0, 25, 3), 4}, r.doc_id in range(0, 25, 5)
        rows[r.lang or ""].append(({k for k, failed in fails.items() if failed}, good, toxic))
    want = {}
    for part, members in rows.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                removed_by[name] += len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in m[0] for m in members) - len(removed),
                    sum(m[0] == {name} for m in members), sum(m[1] for m in removed), sum(m[2] for m in removed),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    got = filter_audit.audit_filters(documents, labels, F.coalesce("lang", F.lit("")))
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want
    assert filter_audit.audit_filters(documents.limit(0), labels, F.lit("")).count() == 0
