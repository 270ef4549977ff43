from collections import Counter

from stellate.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.texts import ODD, documents, invent, words


def multiset(own):
    return Counter(tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))) if own else Counter()


def likeness(one, two):
    common = sum((one & two).values())
    return common / (sum(one.values()) + sum(two.values()) - common)


def plain_search(text, item):
    """The best similarity of any window with as many shingles as the item."""
    own, wanted = words(text), multiset(words(item))
    if not own or not wanted:
        return 0.0
    size = len(words(item))
    return max(likeness(multiset(own[i:i + size]), wanted) for i in range(max(len(own) - size, 0) + 1))


def test_items_are_found_also_when_altered(spark):
    items = [invent(1000 + s, 30 + 15 * s) for s in range(6)] + [None, "", "two words"]
    texts = [invent(s, 80) for s in range(20)]
    for s in range(24):
        own = items[s % 6].split(" ")
        for k in range(s // 6):
            own[(7 * k + s) % len(own)] = "other"
        texts.append(f"{invent(s, 40)} {' '.join(own)} {invent(s + 50, 25)}")
    texts += [*[t for t in ODD if len(t or "") < 10_000], "two words", items[2]]
    docs = documents(spark, texts, 0)
    benchmark = spark.createDataFrame([(f"i{k}", t) for k, t in enumerate(items)] * 2, "item_id string, text string")
    wanted = {(i, f"i{k}"): round(best, 9) for i, t in enumerate(texts) for k, item in enumerate(items)
              if (best := plain_search(t, item)) >= 0.8}
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == wanted
    assert len(found) == len(wanted) >= 12
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(range(len(texts))) - {i for i, _ in wanted})


def test_empty_tables(spark):
    docs = documents(spark, ["a b c d e f"])
    benchmark = spark.createDataFrame([("x", "a b c d e f")], "item_id string, text string")
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
