"""The whole preparation of documents, over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(6)

    def prose(n=120):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))

    item, shared = prose(30), "This line stands on every page"
    clean = {k: prose() for k in range(12)}
    texts = {k: f"{text}\n{shared}" for k, text in clean.items()}
    texts |= {
        20: clean[3] + " and one more",  # a near copy
        21: f"{prose(60)} {item} {prose(60)}",  # a benchmark item inside
        22: "too short",
        23: "again and again the same words " * 40,
        24: None,
    }
    tables = {
        "documents": spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(0, 1, 0), (22, 0, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", item)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == clean
