import re

import pyarrow as pa
import pytest

from stellate.llm.quality_rules import apply_quality_rules, count_rules, fit_quality_model
from tests.llm.texts import ODD, documents, invent, words

TEXTS = [*ODD, "one two three four five six one two three four five", "a line\nb\na line\n \n \na line", "#*$ %&|<> x#",
         "same same same same same same same", *(invent(s) for s in range(5))]


def counted(text):
    found, text = words(text), text or ""
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if words(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_plain_python():
    found = count_rules(pa.array(TEXTS, pa.string()))
    rows = zip(*(found[c].tolist() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True)
    assert list(rows) == [counted(t) for t in TEXTS]


@pytest.fixture(scope="module")
def reviewed(spark):
    """Made-up texts, of which every second is spoilt by signs, and their labels."""
    texts = [invent(s) if s % 2 else re.sub(" ", "%% ", invent(s)) for s in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 300)], "doc_id long, quality int")
    return documents(spark, texts, 0), labels


def test_model_tells_unseen_texts_apart(spark, reviewed):
    docs, labels = reviewed
    judged = apply_quality_rules(docs, fit_quality_model(docs, labels)).where("doc_id >= 300").collect()
    assert len(judged) == 100
    assert sum(r.kept == (r.doc_id % 2 == 1) for r in judged) >= 98


def test_odd_rows_and_missing_labels(spark, reviewed):
    docs, labels = reviewed
    odd = documents(spark, ODD)
    nulls = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    for known in (labels.limit(0), nulls):
        rows = apply_quality_rules(odd.union(odd), fit_quality_model(docs, known)).collect()
        assert len(rows) == 2 * len(ODD)
        assert {r.probability for r in rows} == {0.5}
        assert not any(r.kept for r in rows if r.n_words < 10)
    assert apply_quality_rules(odd.limit(0), fit_quality_model(odd.limit(0), labels)).count() == 0
