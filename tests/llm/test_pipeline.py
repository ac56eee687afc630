"""The corpus pipeline on a few documents made up for the test, odd ones among them, and on empty tables."""

import pytest

import corpus_pipeline
from tests.llm.test_operators import texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, copies int, quality double"


def store(spark, folder, docs, items, labels):
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("benchmark", items, "item_id string, text string"),
                               ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, scratch):
    prose = texts(40, 5)
    item = " ".join(texts(1, 6, 20))
    bodies = [*prose, prose[0], prose[0].upper(), f"{prose[1][::-1]}. {item}. {prose[2][::-1]}", None, "", "x" * 200_000]
    docs = [(k, t, "en", "ab"[k % 2] if k % 7 else None, len(t or ""), 9, 0.5) for k, t in enumerate(bodies)]
    store(spark, scratch, docs, [("i", item), (None, None)], [])
    found = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, scratch)
        assert found.columns[:7] == [c.split()[0] for c in DOCUMENTS.split(", ")]
        left[name] = found.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert len(left["quality classifier"]) == len(docs)
    assert ids["near-duplicates"] == set(range(len(docs))) - {40, 41, 44}
    cut = {r.doc_id: r for r in left["benchmark decontamination"]}
    assert cut.keys() == ids["near-duplicates"] and item not in cut[42].text and cut[42].n_chars == len(cut[42].text)
    assert all(cut[k].text == bodies[k] for k in cut if k != 42)
    assert ids["source mix"] <= cut.keys() and len(left["source mix"]) > len(cut)
    assert sorted(r.doc_id for r in left["shards"]) == sorted(r.doc_id for r in left["source mix"])


def test_empty_tables(spark, scratch):
    store(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
