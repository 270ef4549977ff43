import pytest

from stellate.operators.typed import cast_by_suffix, violation_report
from stellate.vocabulary import SuffixError


def _single(spark, ddl, rows):
    return cast_by_suffix(spark.createDataFrame(rows, ddl))


def test_whole_numbers(spark):
    load = _single(spark, "X_number string", [("48.0",), (" 48 ",), ("48.5",), ("2147483648",), ("NA",), ("abc",)])
    assert sorted(r[0] for r in load.valid.collect() if r[0] is not None) == [48, 48]
    assert load.valid.where("X_number IS NULL").count() == 1
    assert sorted(r[0] for r in load.quarantine.collect()) == ["2147483648", "48.5", "abc"]


def test_percentage_money_and_lengths(spark):
    load = _single(spark, "P_percentage double, M_money double, N_name string",
                   [(0.33, 12.34565, "a" * 80), (1.0, 1.0, "b"), (0.5, 2.0, "c" * 81), (float("nan"), None, None)])
    rows = sorted(load.valid.collect(), key=lambda r: r[2] is None)
    assert len(rows) == 2
    assert str(rows[0][1]) == "12.3457"
    assert rows[1][0] is None
    assert load.quarantine.count() == 2


def test_bool_and_char(spark):
    load = _single(spark, "A_bool long, G_char string", [(1, "M"), (0, "F"), (2, "Female")])
    assert sorted((r[0], r[1]) for r in load.valid.collect()) == [(False, "F"), (True, "M")]


def test_bad_suffixes_fail(spark):
    with pytest.raises(SuffixError, match="no type suffix"):
        _single(spark, "CODE long", [(1,)])
    with pytest.raises(SuffixError, match="unknown type suffix"):
        _single(spark, "X_blob long", [(1,)])


def test_violation_report_counts(spark):
    df = spark.createDataFrame([("48.0",), ("48.5",), (None,)], "X_number string")
    row = violation_report(df, "t").collect()[0]
    assert (row["rows"], row["nulls"], row["violations"]) == (3, 1, 1)
