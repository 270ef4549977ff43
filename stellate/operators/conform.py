"""Renaming, column selection and shape checks driven by the vocabulary.

Names are compared exactly, case included, in Python; every operator ends in a
single projection so Catalyst prunes the unused source columns at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.vocabulary import VOCABULARY


class WidthError(ValueError):
    """A table whose column count or names differ from what the job expects."""


def _col(name: str):
    return F.col(f"`{name}`")


def _check_unique(names: Sequence[str], what: str) -> None:
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"{what} gives two columns the name {name!r} (also {seen[key]!r})")
        seen[key] = name


def rename_by_vocabulary(df: DataFrame, vocabulary: Mapping[str, str] = VOCABULARY) -> DataFrame:
    """Renames every mapped column at once; others pass through; order and values are kept.

    Each name is looked up once, so a->b and b->c never chain. Two columns that would
    end with one name (EMAIL and E_MAIL) fail.
    """
    names = [vocabulary.get(c, c) for c in df.columns]
    _check_unique(names, "renaming by the vocabulary")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """A job-specific rename: each source must exist and no target may exist already."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise KeyError(f"cannot rename absent columns {missing}")
    kept = [c for c in df.columns if c not in mapping]
    clash = [new for new in mapping.values() if new in kept]
    if clash:
        raise ValueError(f"cannot rename onto existing columns {clash}")
    names = [mapping.get(c, c) for c in df.columns]
    _check_unique(names, "renaming")
    return df.toDF(*names)


def vetted_names(vocabulary: Mapping[str, str] = VOCABULARY) -> set[str]:
    return set(vocabulary.values())


def keep_vetted_columns(df: DataFrame, vocabulary: Mapping[str, str] = VOCABULARY) -> DataFrame:
    """Keeps only columns whose names are vocabulary targets, in input order."""
    allowed = vetted_names(vocabulary)
    return df.select(*[_col(c) for c in df.columns if c in allowed])


def exclude_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Removes the listed columns, ignoring absent names; the rest keep input order."""
    drop = set(names)
    return df.select(*[_col(c) for c in df.columns if c not in drop])


def drop_columns_strict(df: DataFrame, names: str | Iterable[str]) -> DataFrame:
    """Removes named columns and fails when one of them does not exist."""
    names = [names] if isinstance(names, str) else list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns {missing}")
    return exclude_columns(df, names)


def check_width(df: DataFrame, expected: int, names: Sequence[str] | None = None,
                table: str = "table") -> DataFrame:
    """Raises WidthError unless the column count, and the names when given, are as expected."""
    actual = len(df.columns)
    if actual != expected:
        raise WidthError(f"{table} has {actual} columns, expected {expected}")
    if names is not None and list(df.columns) != list(names):
        raise WidthError(f"{table} has columns {df.columns}, expected {list(names)}")
    return df


def width_matches(df: DataFrame, expected: int, names: Sequence[str] | None = None) -> bool:
    try:
        check_width(df, expected, names)
    except WidthError:
        return False
    return True
