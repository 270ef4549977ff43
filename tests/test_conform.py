import pytest

from stellate.operators.conform import (WidthError, check_width, drop_columns_strict, exclude_columns,
                                        keep_vetted_columns, rename_by_vocabulary, rename_columns)


def test_rename_is_one_step_and_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, PRODUCT_NAME long")
    out = rename_by_vocabulary(df, {"a": "b", "b": "c", "product_name": "x"})
    assert out.columns == ["b", "c", "PRODUCT_NAME"]


def test_rename_clash_fails(spark):
    df = spark.createDataFrame([("x", "y")], "EMAIL string, E_MAIL string")
    with pytest.raises(ValueError):
        rename_by_vocabulary(df)


def test_rename_columns_checks(spark):
    df = spark.createDataFrame([(1, 2)], "Id long, TARGET_id long")
    with pytest.raises(ValueError):
        rename_columns(df, {"Id": "TARGET_id"})
    with pytest.raises(KeyError):
        rename_columns(df, {"id": "X"})


def test_vetted_and_exclusions_keep_input_order(spark):
    df = spark.createDataFrame([(1, "n", 2, "x")], "PRODUCT_id long, PRODUCT_name string, CODE long, PRODUCT_NAME2 string")
    assert keep_vetted_columns(df).columns == ["PRODUCT_id", "PRODUCT_name"]
    assert exclude_columns(df, ["CODE", "absent"]).columns == ["PRODUCT_id", "PRODUCT_name", "PRODUCT_NAME2"]
    with pytest.raises(KeyError):
        drop_columns_strict(df, "code")


def test_width_check(spark):
    # The conflicting left frame of the merge example: three columns.
    df = spark.createDataFrame([("A", 1, "J")], "CODE string, Column1 long, Column2 string")
    check_width(df, 3)
    with pytest.raises(WidthError, match="3 columns, expected 5"):
        check_width(df, 5)
    with pytest.raises(WidthError):
        check_width(df, 3, ["CODE", "Column1", "Other"])
