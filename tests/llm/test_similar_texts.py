import random

from stellate.llm import similar_texts
from stellate.llm.similar_texts import group_similar_documents, keep_one_of_similar
from tests.llm.texts import ODD, documents, invent, jaccard


def altered(text, seed, changes):
    pick, own = random.Random(seed), text.split(" ")
    for _ in range(changes):
        own[pick.randrange(len(own))] = f"x{pick.randrange(1000)}"
    return " ".join(own)


def plain_groups(texts):
    """For each text the first member of its class and its number of links, over all pairs."""
    distinct = sorted({t or "" for t in texts})
    links = {t: [u for u in distinct if u != t and jaccard(t, u) >= 0.8] for t in distinct}
    out = {}
    for t in distinct:
        group, open_ = {t}, [t]
        while open_:
            for u in links[open_.pop()]:
                if u not in group:
                    group.add(u)
                    open_.append(u)
        out[t] = min(i for i, u in enumerate(texts) if (u or "") in group), len(links[t])
    return [out[t or ""] for t in texts]


def sample():
    base = [invent(s, 120) for s in range(30)]
    near = [altered(base[i % 10], i, 1 + i % 5) for i in range(80)]
    return [*base, *near, *base[:5], *[t for t in ODD if len(t or "") < 50_000], "a b c", None]


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = sample()
    whole = similar_texts.BLOCK_SHINGLES, similar_texts.BLOCK_TEXTS
    for most_shingles, most_texts in (whole, (700, whole[1]), (whole[0], 5)):  # the last two part a class among several tasks
        monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", most_shingles)
        monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", most_texts)
        rows = group_similar_documents(documents(spark, texts, 0)).collect()
        assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == \
            [(i, *group) for i, group in enumerate(plain_groups(texts))]


def test_one_document_of_each_group_stays_whole(spark):
    texts = sample()
    docs = documents(spark, texts, 0).withColumnRenamed("source", "text_key")
    kept = keep_one_of_similar(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({first for first, _ in plain_groups(texts)})


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", invent(1)]).selectExpr("if(doc_id = 3, 3, NULL) AS doc_id", "text")
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in group_similar_documents(docs).collect()) == [(0, 0), (0, 0), (3, 3)]
    assert keep_one_of_similar(docs).count() == 2
    assert group_similar_documents(docs.limit(0)).count() == 0
    assert keep_one_of_similar(docs.limit(0)).count() == 0
