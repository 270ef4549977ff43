import datetime as dt

from stellate.operators.keys import assign_surrogate_key


def test_hot_group_of_identical_rows_keys_densely(spark):
    rows = [(5, "hot")] * 300 + [(i, f"v{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(7)
    keyed = assign_surrogate_key(df, "SK", ["a", "b"]).orderBy("SK").collect()
    assert [r.SK for r in keyed] == list(range(1, 901))
    hot = [r.SK for r in keyed if r.b == "hot"]
    assert hot == list(range(hot[0], hot[0] + 300))
    expected = sorted(rows)
    assert [(r.a, r.b) for r in keyed] == expected
