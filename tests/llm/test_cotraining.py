import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stellate.llm.cotraining import INPUTS, _name_code, fit_two_view_model, keep_good_documents, metadata_features, pseudo_label, score_documents
from stellate.llm.ngrams import WIDTH, sparse_features
from tests.llm.texts import ODD, documents, invent


def spoilt(seed):
    return re.sub(" ", " | ", invent(seed))


def test_few_labels_and_many_unlabelled_texts(spark):
    docs = documents(spark, [invent(s) if s % 2 else spoilt(s) for s in range(600)], 0)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    model = fit_two_view_model(docs, labels)
    scored = score_documents(docs, model).where("doc_id >= 80").collect()
    assert len(scored) == 520
    assert sum(r.kept == (r.doc_id % 2 == 1) for r in scored) >= 510
    kept = keep_good_documents(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {r.doc_id for r in scored if r.kept}


def test_odd_rows_get_a_score(spark):
    odd = documents(spark, ODD).union(spark.createDataFrame([(None,) * 5] * 2, documents(spark, []).schema))
    for labels in ([], [(1, 1), (4, 0), (4, 1), (None, 1), (9, None)]):
        model = fit_two_view_model(odd, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = score_documents(odd, model).collect()
        assert len(rows) == len(ODD) + 2
        assert all(0 <= r.quality <= 1 for r in rows)
    assert keep_good_documents(odd.limit(0), model).count() == 0


def test_every_document_that_a_view_is_sure_of_teaches_the_other(spark):
    docs = documents(spark, [invent(s) if s % 2 else spoilt(s) for s in range(400)], 0)
    model = fit_two_view_model(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int"), rounds=0)
    for_text, for_metadata = pseudo_label(docs.repartition(7), model, confident=0.8)
    rows = pa.RecordBatch.from_pandas(docs.select(*INPUTS).toPandas())
    both, metadata = model.margins(rows), metadata_features(rows)
    sure = [1 / (1 + np.exp(-(slope * both[:, view] + shift))) for view, (slope, shift) in enumerate(model.alone)]
    texts = np.zeros((len(rows), WIDTH))
    for i, (index, value) in enumerate(sparse_features(rows["text"])):
        texts[i, index] = value
    for lessons, features, p in ((for_text, texts, sure[1]), (for_metadata, metadata, sure[0])):
        assert lessons.labels.tolist() == [0, 1]
        for mean, told in zip(lessons.means, (1 - p >= 0.8, p >= 0.8)):
            assert told.sum() > 50
            np.testing.assert_allclose(mean, features[told].mean(axis=0), rtol=1e-4, atol=1e-6)


def test_unlabelled_sources_and_words_change_the_model(spark):
    """Only unlabelled documents hold these words; they stand on the sites that also hold the good, or the bad, labelled ones."""
    texts = [(invent(s) if s % 2 else spoilt(s)) + (f" {'kept' if s % 2 else 'lost'}word" * 20 if s >= 80 else "") for s in range(3000)]
    docs = documents(spark, texts, 0).withColumn("source", F.when(F.col("doc_id") % 2 == 1, "good.example").otherwise("bad.example"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    new = documents(spark, ["keptword " * 30, "lostword " * 30])
    first, last = ([r.text_margin for r in score_documents(new, fit_two_view_model(docs, labels, rounds=n)).orderBy("doc_id").collect()]
                   for n in (0, 2))
    assert last[0] - last[1] > first[0] - first[1] + 1


def test_names_count_whole():
    names = [f"{part}.example.com" for part in ("shop-a", "shop-b", "news-a")]
    assert len({_name_code(n) for n in names}) == 3
