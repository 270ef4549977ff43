"""The whole way from raw documents to shards, over small made-up tables."""

import re

import corpus_pipeline
from tests.llm.texts import documents, invent


def test_every_stage_takes_effect(spark, tmp_path):
    item = invent(9000, 40)
    good = [invent(s, 80) for s in range(300)]
    texts = [*good, *(re.sub(" ", " | ", invent(s, 80)) for s in range(300, 400)), *good[:20],
             *(f"{t} tail" for t in good[20:40]), *(f"{invent(s, 40)} {item}" for s in range(500, 510)), None, ""]
    docs = documents(spark, texts, 0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "slot", "shard"]
    kept = {r.doc_id for r in out.collect()}
    assert len(kept & set(range(300))) >= 297
    assert len(kept & set(range(300, 400))) <= 2
    assert not kept & set(range(400, 450))
