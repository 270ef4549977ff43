import pytest

from stellate.operators.joins import lookup_join


def test_null_safe_lookup_with_suffixes(spark):
    left = spark.createDataFrame([(None, "l1"), (1, "l2")], "K long, NOTE string")
    right = spark.createDataFrame([(None, "r1"), (2, "r2")], "K long, NOTE string")
    out = lookup_join(left, right, "K")
    assert out.columns == ["K", "NOTE_x", "NOTE_y"]
    assert [tuple(r) for r in out.collect()] == [(None, "l1", "r1")]
    assert lookup_join(left, right, "K", null_safe=False).count() == 0


def test_key_in_place_and_clash(spark):
    left = spark.createDataFrame([("a", 1)], "A string, K long")
    right = spark.createDataFrame([(1, "b")], "K long, B string")
    assert lookup_join(left, right, "K", key_first=False).columns == ["A", "K", "B"]
    left2 = spark.createDataFrame([(1, "a", "b")], "K long, NOTE string, NOTE_y string")
    right2 = spark.createDataFrame([(1, "c")], "K long, NOTE string")
    with pytest.raises(ValueError):
        lookup_join(left2, right2, "K")
