import re
from decimal import Decimal

from hypothesis import given, settings, strategies as st

from stellate.functions.nulls import MISSING_TOKENS
from stellate.sources.exports import BOOLEANS, infer_types, read_as

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = [None, "", " NA ", "48", "48.0", "4.8e1", "12.5", "+7.", ".5", "-0.0e9", "9223372036854775807", "9223372036854775808",
          "-9223372036854775808", "1e18", "1e19", "1200e-2", "1201e-2", "0e99999999999", "1e99999999999", "1e-99999999999", "true",
          "FALSE", "tRUE", "x", ".", "1 2", "1_000", "٣", "5.00000000000000000000000000000000000001", "\t6\n"]


def kind(value):
    text = None if value is None else value.strip(" \t\n\x0b\f\r")
    if text is None or text in MISSING_TOKENS:
        return "missing"
    if not NUMBER.fullmatch(text):
        return "boolean" if text in BOOLEANS else "text"
    digits, _, exponent = text.lower().partition("e")
    if Decimal(digits) == 0:
        return "whole"
    if abs(int(exponent or 0)) > 1000:
        return "number"
    exact = Decimal(text)
    return "whole" if exact == exact.to_integral_value() and -2**63 <= exact < 2**63 else "number"


def expected(values):
    kinds = [kind(v) for v in values]
    missing, whole, numbers = (kinds.count(k) for k in ("missing", "whole", "number"))
    found = set(kinds) - {"missing"}
    data_type = ("double" if not found else "bigint" if found == {"whole"} else "double" if found <= {"whole", "number"} else
                 "boolean" if found == {"boolean"} else "string")
    return data_type, missing, whole, numbers, len(kinds) - missing - whole - numbers


def test_each_field_alone(spark):
    table = spark.createDataFrame([FIELDS], ", ".join(f"c{i} string" for i in range(len(FIELDS))))
    for row, value in zip(infer_types(table).collect(), FIELDS, strict=True):
        assert tuple(row)[1:] == expected([value]), value


def test_one_late_value_widens_its_column(spark):
    values = [str(n) for n in range(5000)] + ["12.5"]
    table = spark.createDataFrame([(v, "7", "true") for v in values], "a string, b string, c string")
    types = {r.column_name: r.data_type for r in infer_types(table).collect()}
    assert types == {"a": "double", "b": "bigint", "c": "boolean"}
    assert dict(read_as(table, types).dtypes) == types
    assert read_as(table, types).selectExpr("sum(a)", "sum(b)", "count_if(c)").first() == (sum(range(5000)) + 12.5, 7 * 5001, 5001)
    assert infer_types(table.limit(0)).where("data_type = 'double'").count() == 3


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.sampled_from(FIELDS) | st.from_regex(NUMBER, fullmatch=True).filter(lambda t: len(t) < 40), min_size=1, max_size=6))
def test_columns_match_exact_arithmetic(spark, values):
    row = infer_types(spark.createDataFrame([(v,) for v in values], "a string")).first()
    assert tuple(row)[1:] == expected(values)
