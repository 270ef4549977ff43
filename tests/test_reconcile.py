import pytest

from stellate.operators.reconcile import ReconcileError, find_conflicts, reconcile_tables


def _frames(spark, towns=("Bergen", "Turku", None)):
    """Made-up retailer sites in a sales copy and a CRM copy."""
    sales = spark.createDataFrame([(11, 900, towns[0]), (12, 901, towns[1]), (15, None, towns[2])],
                                  "SITE long, RETAILER long, CITY string")
    crm = spark.createDataFrame([(12, "Turku", 0), (15, "Malmo", 1), (19, None, 1)], "SITE long, CITY string, ACTIVE int")
    return sales, crm


def test_each_copy_fills_the_gaps_of_the_other(spark):
    sales, crm = _frames(spark)
    out = reconcile_tables(sales, crm, "SITE")
    assert out.columns == ["SITE", "RETAILER", "CITY", "ACTIVE"]
    assert {r.SITE: tuple(r)[1:] for r in out.collect()} == {
        11: (900, "Bergen", None), 12: (901, "Turku", 0), 15: (None, "Malmo", 1), 19: (None, None, 1)}


def test_different_values_are_refused_and_listed(spark):
    sales, crm = _frames(spark, ("Bergen", "Abo", "Lund"))
    with pytest.raises(ReconcileError, match="CITY.*SITE"):
        reconcile_tables(sales, crm, "SITE")
    cells = {tuple(r) for r in find_conflicts(sales, crm, "SITE").collect()}
    assert cells == {(12, "CITY", "Abo", "Turku"), (15, "CITY", "Lund", "Malmo")}


def test_gaps_fill_and_bad_keys(spark):
    left = spark.createDataFrame([(1, None), (2, float("nan"))], "K long, V double")
    right = spark.createDataFrame([(1, 5.0), (2, 6.0)], "K long, V double")
    assert sorted(map(tuple, reconcile_tables(left, right, "K").collect())) == [(1, 5.0), (2, 6.0)]
    with pytest.raises(KeyError):
        reconcile_tables(left, right.withColumnRenamed("K", "Q"), "K")
    dup = spark.createDataFrame([(1, 1.0), (1, 1.0)], "K long, V double")
    with pytest.raises(ReconcileError):
        reconcile_tables(dup, right, "K")
    nul = spark.createDataFrame([(None, 1.0)], "K long, V double")
    with pytest.raises(ReconcileError):
        reconcile_tables(nul, right, "K")
    text = spark.createDataFrame([(1, "a")], "K long, V string")
    with pytest.raises(ReconcileError):
        reconcile_tables(text, right, "K")


def test_symmetric_and_idempotent(spark):
    left, right = _frames(spark)
    ab = reconcile_tables(left, right, "SITE")
    ba = reconcile_tables(right, left, "SITE").select(*ab.columns)
    assert sorted(map(tuple, ab.collect())) == sorted(map(tuple, ba.collect()))
    again = reconcile_tables(ab, left, "SITE").select(*ab.columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ab.collect()))
