import pytest
from pyspark.sql import functions as F

from stellate.llm.mixing import fit_rates, mix_documents, plan_mix
from tests.llm.texts import ODD, documents, invent

SHARES = {"a": 0.5, "b": 0.3, "c": 0.2}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts of three domains with words of their own, 6 to 3 to 1, half of them labelled."""
    kinds = ["a"] * 6 + ["b"] * 3 + ["c"]
    texts = [invent(s, 30 + s % 40).replace("w", kinds[s % 10]) for s in range(1000)]
    labelled = spark.createDataFrame([(i, kinds[i % 10]) for i in range(500)], "doc_id long, domain string")
    return documents(spark, texts, 0), labelled, kinds


@pytest.mark.parametrize("least_rate", [0.0, 1.0])
def test_shares_are_met(spark, corpus, least_rate):
    docs, labelled, kinds = corpus
    rows = plan_mix(docs, labelled, SHARES, least_rate).collect()
    assert len(rows) == 1000
    assert min(r.rate for r in rows) >= least_rate
    assert min(r.n_copies for r in rows) >= least_rate
    total = sum(r.tokens * r.rate for r in rows)
    for domain, share in SHARES.items():
        assert sum(r.tokens * r.rate * r.membership[domain] for r in rows) / total == pytest.approx(share, abs=0.002)
        real = sum(r.tokens * r.n_copies for r in rows if kinds[r.doc_id % 10] == domain)
        assert real / sum(r.tokens * r.n_copies for r in rows) == pytest.approx(share, abs=0.05)


def test_documents_are_repeated_as_planned(spark, corpus):
    docs, labelled, _ = corpus
    docs = docs.withColumnRenamed("source", "membership")
    mixed = mix_documents(docs, labelled, SHARES, 1.0)
    assert mixed.columns == docs.columns
    planned = plan_mix(docs, labelled, SHARES, 1.0).select("doc_id", F.col("n_copies").cast("long"))
    assert sorted(mixed.groupBy("doc_id").count().collect()) == sorted(planned.collect())


def test_odd_rows_and_missing_labels(spark, corpus):
    _, labelled, _ = corpus
    odd = documents(spark, ODD).union(spark.createDataFrame([(None,) * 5], documents(spark, []).schema))
    for known in (labelled, labelled.limit(0)):
        assert plan_mix(odd, known, SHARES).count() == len(ODD) + 1
        assert mix_documents(odd, known, SHARES, 1.0).count() >= len(ODD) + 1
        assert mix_documents(odd.limit(0), known, SHARES).count() == 0


def share_of_first(spark, rows, wanted, least_rate=0.0):
    members = spark.createDataFrame(rows, "tokens long, membership array<double>")
    rates = members.withColumn("rate", fit_rates(members, ["a", "b"], {"a": wanted, "b": 1 - wanted}, least_rate)).collect()
    assert min(r.rate for r in rates) >= least_rate
    return sum(r.tokens * r.rate * r.membership[0] for r in rates) / sum(r.tokens * r.rate for r in rates)


@pytest.mark.parametrize("least_rate", [0.0, 1.0])
def test_documents_of_almost_equal_memberships_meet_the_targets(spark, least_rate):
    rows = [(100, [0.45, 0.55])] * 500 + [(100, [0.55, 0.45])] * 500
    assert share_of_first(spark, rows, 0.53, least_rate) == pytest.approx(0.53, abs=0.002)


def test_a_share_out_of_reach_is_reported(spark, caplog):
    rows = [(100, [0.45, 0.55])] * 500 + [(100, [0.55, 0.45])] * 500
    assert share_of_first(spark, rows, 0.7) == pytest.approx(0.55, abs=0.01)
    assert "wanted are 0.7" in caplog.text
