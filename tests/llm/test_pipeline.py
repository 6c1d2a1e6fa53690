"""The whole pipeline on a small corpus with one planted case for every stage."""

import random

import corpus_pipeline
from cinerank.llm.words import settle
from tests.llm import brute

# Made-up words that mark toxic texts in this test.
INSULTS = ["grumwit", "snarvok", "blegtroll"]


def planted_corpus():
    rng = random.Random(12)
    rows = {i: brute.prose(rng, 120, 10 ** 6) for i in range(60)}
    labels = [(i, 1, 0) for i in range(30)]
    for i in range(100, 130):
        rows[i] = f"{brute.prose(rng, 40, 10 ** 6)} {rng.choice(INSULTS)} {rng.choice(INSULTS)}"
        labels.append((i, 1, 1))
    rows[200] = brute.edited(rng, rows[7], 1)
    passage = brute.prose(rng, 80, 10 ** 6)
    rows[210] = f"{brute.prose(rng, 150, 10 ** 6)} {passage}"
    rows[211] = f"{passage} {brute.prose(rng, 150, 10 ** 6)}"
    question = "how many apples does the old farmer keep in his barn when the long winter begins"
    rows[220] = f"{brute.prose(rng, 60, 10 ** 6)} {question} {brute.prose(rng, 60, 10 ** 6)}"
    rows[230] = f"{brute.prose(rng, 60, 10 ** 6)} here {brute.prose(rng, 60, 10 ** 6)}"
    return rows, labels, [(1, question), (2, "here"), (3, None)]


def test_each_stage_removes_its_planted_case(spark, tmp_path):
    rows, labels, items = planted_corpus()
    documents = brute.table(spark, [*rows.items(), (5, rows[5]), (None, "without an id"), (300, None), (301, "")],
                            sources=("web", "books")).selectExpr("*", "'x' as _text", "1 as component", "2 as label")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, ids, texts = documents, [], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, str(tmp_path)), "stage")
        ids.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
        if name != "packing":
            assert sorted(docs.columns) == sorted(documents.columns)
            texts = {r.doc_id: r.text for r in docs.collect()}
    clean = [*(i for i in rows if not 100 <= i < 130), None, 300, 301]
    assert ids[0] == sorted([*clean, 5], key=str)
    clean.remove(200)
    assert ids[1] == ids[2] == sorted(clean, key=str)
    clean.remove(220)
    assert ids[3] == sorted(clean, key=str)
    assert set(ids[4]) == set(clean)
    assert texts.pop(211).split() == rows[211].split()[80:]
    assert all(texts[i] == rows[i] for i in texts if i in rows)


def test_empty_tables(spark, tmp_path):
    documents = brute.table(spark, ["a"]).limit(0)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
