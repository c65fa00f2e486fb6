"""The corpus pipeline on a small corpus with one document for each reason to drop it."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_documents(spark, docs, tmp_path):
    rng = random.Random(8)
    texts = {i: " ".join(f"word{rng.randrange(400)}" for _ in range(60)).capitalize() + "." for i in range(60)}
    junk = {100 + i: " ".join("NOISE%d!!" % rng.randrange(50) for _ in range(40)) for i in range(30)}
    item = " ".join(f"item{i}" for i in range(20))
    extra = {200: texts[1], 201: texts[2] + " more", 202: texts[3][:200] + " " + item, 203: None}
    docs(list((texts | junk | extra).items())).drop("score", "kept").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts | junk], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) - {203} == set(texts)
    assert all(r.lossless for r in found.values())


def test_empty_tables(spark, docs, tmp_path):
    docs([]).drop("score", "kept").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
