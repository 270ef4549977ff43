"""Star tables: a declared spec turned into a validated, typed, keyed and linked table.

Every table goes through the same plan: rename by the vocabulary, keep vetted
columns, check the width, type by suffix (rule breakers go to quarantine), reject
NULL business keys, number the rows, stamp the load time and resolve the links.
The stored layout is surrogate key, ``Timestamp``, business key, the other columns
in order, then one ``SK_`` link column per link.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType, _parse_datatype_string

from stellate.functions.stamps import stamp_load_time
from stellate.operators.conform import check_width, exclude_columns, keep_vetted_columns, rename_by_vocabulary
from stellate.operators.keys import BusinessKeyError, assign_surrogate_key
from stellate.operators.links import link_surrogate
from stellate.operators.typed import cast_by_suffix
from stellate.vocabulary import VOCABULARY, rule_for


@dataclass(frozen=True)
class Link:
    """Link ``column`` to ``parent``'s business key (``parent_column``, default the same name)."""

    column: str
    parent: str
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"SK_{self.column}"


@dataclass(frozen=True)
class TableSpec:
    """What a stored table holds and how it is checked."""

    name: str
    width: int
    business_key: str | None = None
    links: tuple[Link, ...] = ()
    names: tuple[str, ...] | None = None      # expected business column names, when checked
    required: tuple[str, ...] = ()             # columns whose NULL breaks a rule (quarantine)
    exclude: tuple[str, ...] = ()              # vetted columns the table leaves out
    vocabulary: Mapping[str, str] = field(default_factory=lambda: VOCABULARY)

    @property
    def surrogate_key(self) -> str:
        return f"SK_{self.business_key}" if self.business_key else f"SK_{self.name}"

    def layout_names(self, business_columns: Sequence[str]) -> list[str]:
        """Stored column names in order; fails when two of them clash."""
        names = [self.surrogate_key, "Timestamp", *business_columns, *[link.name for link in self.links]]
        seen = set()
        for n in names:
            if n.lower() in seen:
                raise ValueError(f"{self.name}: the stored layout names {n!r} twice")
            seen.add(n.lower())
        return names


@dataclass
class StarTable:
    spec: TableSpec
    table: DataFrame          # validated, keyed and linked rows in the stored layout
    quarantine: DataFrame     # source rows that broke a type rule, with the broken columns


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename by the vocabulary, keep vetted columns, check width (and names), business key first."""
    vetted = keep_vetted_columns(rename_by_vocabulary(df, spec.vocabulary), spec.vocabulary)
    vetted = exclude_columns(vetted, spec.exclude)
    check_width(vetted, spec.width, spec.names, spec.name)
    if spec.business_key:
        if spec.business_key not in vetted.columns:
            raise KeyError(f"{spec.name}: business key {spec.business_key} is missing")
        order = [spec.business_key] + [c for c in vetted.columns if c != spec.business_key]
        vetted = vetted.select(*[F.col(f"`{c}`") for c in order])
    return vetted


def stored_schema(spec: TableSpec, business_columns: Sequence[str]) -> StructType:
    """The stored layout with the types the column suffixes name."""
    names = spec.layout_names(business_columns)
    fields = [StructField(spec.surrogate_key, LongType(), False), StructField("Timestamp", TimestampNTZType(), False)]
    for c in business_columns:
        fields.append(StructField(c, _parse_datatype_string(rule_for(c).spark_type), c != spec.business_key))
    fields += [StructField(link.name, LongType(), True) for link in spec.links]
    assert [f.name for f in fields] == names
    return StructType(fields)


def build_table(df: DataFrame, spec: TableSpec, load_time: dt.datetime,
                parents: Mapping[str, StarTable] | None = None, start_key: int = 1,
                stage_input: bool = True) -> StarTable:
    """Runs the whole table plan; links to parents that are not given stay at 0 (pending).

    ``stage_input`` writes the checked (typed) rows once before keying. The range sort of
    the keying reads its input twice (bound sampling, then the shuffle) and the quarantine
    reads it again, so without staging the input plan and the suffix casts run three times.
    """
    parents = dict(parents or {})
    vetted = conform(df, spec)
    columns = vetted.columns
    spec.layout_names(columns)
    typed = cast_by_suffix(vetted, stage=stage_input)
    valid = typed.valid
    for col in spec.required:
        valid = valid.where(F.col(f"`{col}`").isNotNull())
    quarantine = typed.quarantine
    if spec.required:
        missing = F.filter(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in spec.required]),
                           lambda x: x.isNotNull())
        extra = typed.valid.where(F.size(missing) > 0).select(
            *[F.col(f"`{c}`").cast("string").alias(c) for c in columns], missing.alias("_broken_columns"))
        quarantine = quarantine.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns],
                                       "_broken_columns").unionByName(extra)
    keyed = assign_surrogate_key(valid, spec.surrogate_key, columns, start=start_key)
    if spec.business_key and keyed.where(F.col(f"`{spec.business_key}`").isNull()).limit(1).count():
        raise BusinessKeyError(f"{spec.name}: business key {spec.business_key} holds NULL values")
    table = stamp_load_time(keyed, load_time).select(spec.surrogate_key, "Timestamp", *columns)
    for link in spec.links:
        parent = table if link.parent == spec.name else (parents[link.parent].table if link.parent in parents else None)
        if parent is None:
            table = table.withColumn(link.name, F.when(F.col(f"`{link.column}`").isNotNull(), F.lit(0)).cast("bigint"))
            continue
        parent_spec = spec if link.parent == spec.name else parents[link.parent].spec
        table = link_surrogate(table, link.column, parent, link.parent_column or parent_spec.business_key,
                               parent_spec.surrogate_key, link.name)
    schema = stored_schema(spec, columns)
    return StarTable(spec, table.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields]), quarantine)
