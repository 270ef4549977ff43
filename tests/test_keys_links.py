import datetime as dt

from stellate.operators.keys import assign_surrogate_key, latest_rows
from stellate.operators.links import link_self, link_surrogate, relink_pending
from stellate.plans.linking import duplicate_retailer_headquarters, same_office_groups


def _plain(rows):
    return sorted(tuple("NaN" if v != v else v for v in r) for r in rows)


def test_keys_dense_and_layout_independent(spark):
    rows = [(i % 7, float(i % 3) if i % 5 else float("nan"), None if i % 4 == 0 else f"s{i % 6}") for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b double, c string")
    one = assign_surrogate_key(df.coalesce(1), "SK", ["a", "b", "c"])
    seven = assign_surrogate_key(df.repartition(7), "SK", ["a", "b", "c"])
    assert _plain(one.collect()) == _plain(seven.collect())
    keys = [r.SK for r in one.collect()]
    assert sorted(keys) == list(range(1, 201))
    brute = sorted(rows, key=lambda r: (r[0], r[1] != r[1], 0.0 if r[1] != r[1] else r[1], r[2] is None, r[2] or ""))
    assert [tuple("NaN" if v != v else v for v in tuple(r)[1:]) for r in one.orderBy("SK").collect()] == \
        [tuple("NaN" if v != v else v for v in r) for r in brute]
    assert assign_surrogate_key(df.limit(0), "SK").count() == 0


def test_latest_rows(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "c")], "k long, t long, v string")
    assert sorted(map(tuple, latest_rows(df, "k", ["t"]).collect())) == [(1, 20, "b"), (2, 5, "c")]


def test_three_state_self_link(spark):
    staff = spark.createDataFrame([(10, None), (20, 10), (30, 99), (40, 40)], "staff long, manager long")
    keyed = assign_surrogate_key(staff, "SK", ["staff"])
    out = link_self(keyed, "manager", "staff", "SK", "SK_manager")
    assert sorted((r.staff, r.SK, r.SK_manager) for r in out.collect()) == [
        (10, 1, None), (20, 2, 1), (30, 3, 0), (40, 4, 4)]


def test_link_keeps_row_count_and_relink(spark):
    parent = spark.createDataFrame([(7, 1, dt.datetime(2024, 1, 1)), (7, 2, dt.datetime(2024, 1, 2)),
                                    (7, 3, dt.datetime(2024, 1, 2))], "code long, SK long, Timestamp timestamp_ntz")
    child = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 8)], "id long, fk long")
    linked = link_surrogate(child, "fk", parent, "code", "SK", "SK_fk")
    assert linked.count() == 4
    assert sorted((r.id, r.SK_fk) for r in linked.collect()) == [(1, 3), (2, 3), (3, None), (4, 0)]
    stored = spark.createDataFrame([(1, 7, 1), (2, 8, 0), (3, None, None)], "id long, fk long, SK_fk long")
    late = parent.unionByName(spark.createDataFrame([(8, 9, dt.datetime(2024, 2, 1))],
                                                    "code long, SK long, Timestamp timestamp_ntz"))
    once = relink_pending(stored, "fk", "SK_fk", late, "code", "SK", newest_by="Timestamp")
    assert sorted(map(tuple, once.collect())) == [(1, 7, 1), (2, 8, 9), (3, None, None)]
    twice = relink_pending(once, "fk", "SK_fk", late, "code", "SK", newest_by="Timestamp")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_same_offices_over_several_steps(spark):
    """Made-up offices: 1-2 by phone, 2-3 by name and place, 4 and 5 alike but in different zones, 6 without anything."""
    rows = [(1, "Aa", "z", 1, "+1 (2) 3"), (2, "Stra\u00dfe  X", "z", 1, "123"), (3, " STRASSE x", "z", 1, None), (4, "B", "y", 1, "-"),
            (5, "B", None, 1, ""), (6, None, None, None, None), (7, "b ", "y", 1, "77")]
    df = spark.createDataFrame(rows, "RETAILER_CODEMR long, RETAILER_NAME string, POSTAL_ZONE string, COUNTRY_CODE long, PHONE string")
    groups = {r.RETAILER_CODEMR: r.group_code for r in same_office_groups(df.union(df)).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 7: 4, 5: 5, 6: 6}


def test_every_office_is_listed_once_with_its_retailers(spark, sf001):
    rows = duplicate_retailer_headquarters(spark, sf001).collect()
    offices = {r.RETAILER_CODEMR for r in spark.read.parquet(f"{sf001}/retailer_headquarters.parquet").collect()}
    assert len(rows) == len(offices) and {r.RETAILER_CODEMR for r in rows} == offices
    by_group = {r.group_code: r for r in rows}
    assert sum(r.offices for r in by_group.values()) == len(offices)
    owned = spark.read.parquet(f"{sf001}/retailer.parquet").where("RETAILER_CODEMR IS NOT NULL").collect()
    assert sum(r.retailers for r in by_group.values()) == sum(r.RETAILER_CODEMR in offices for r in owned)
    assert len(by_group) < len(rows)
