from collections import defaultdict

import pytest

from stellate.llm import sharding
from stellate.llm.sharding import assign_shards
from tests.llm.texts import ODD, documents, invent


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))


@pytest.mark.parametrize("range_rows", [sharding.RANGE_ROWS, 100])
def test_shards_have_near_equal_bytes(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    texts = [invent(s % 1500 if s % 3 else 7, 20) for s in range(6000)]  # a third of all rows hold the same text
    rows = assign_shards(documents(spark, texts), 8).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len(texts)
    check_slots(rows, 8)
    sizes = [sum(len(r.text) + 1 for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 8


def test_odd_and_few_rows(spark):
    docs = documents(spark, ODD).withColumnRenamed("source", "shard")
    rows = assign_shards(docs.union(docs), 4)
    assert rows.columns == ["doc_id", "text", "lang", "n_chars", "slot", "shard"]
    rows = rows.collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(1, len(ODD) + 1)] * 2)
    check_slots(rows, 4)
    check_slots(assign_shards(docs.limit(2)).collect(), 16)
    assert assign_shards(docs.limit(0)).count() == 0
