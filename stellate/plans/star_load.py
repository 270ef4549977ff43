"""Loads of the whole star into one set of stored tables.

Each table is declared by its main source and the lookups that every row of it needs. No source row gets lost on the way:
it is stored, or set aside because a value breaks a rule or a lookup row is missing. All tables of a load become visible
together. An appended load goes on with the stored keys and links to stored and new parents alike; then it resolves the links
that were waiting, and rewrites only the rows that hold one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, functions as F

from stellate.functions.names import full_name
from stellate.functions.stamps import init_link_placeholders, stamp_load_time
from stellate.operators.conform import drop_columns_strict, rename_by_vocabulary, rename_columns
from stellate.operators.joins import broadcast_if_small
from stellate.operators.keys import BusinessKeyError, assign_surrogate_key
from stellate.operators.links import link_to_keys, parent_keys
from stellate.operators.typed import REASONS, typed_column
from stellate.plans import retail
from stellate.plans.star import TableSpec, conform
from stellate.session import materialize, run_concurrently, staged_copies
from stellate.sources.table_set import Part, TableSet, Version, move_rows, set_aside
from stellate.vocabulary import rule_for

MISSING = "_missing_lookups"
STORED, QUARANTINED, NO_LOOKUP = "stored", "quarantined", "no_lookup"
_SOURCE = "source values"
_LAST = "sorted last"


class UnaccountedRows(RuntimeError):
    """A load whose outcomes do not add up to its source rows."""


@dataclass(frozen=True)
class TableSource:
    """Where a star table's rows come from. A row needs one row of each lookup, by the named key; NULL matches none."""

    spec: TableSpec
    rows: DataFrame
    lookups: Mapping[str, DataFrame] = field(default_factory=dict)
    with_full_name: bool = False


def star_sources(product: DataFrame, product_type: DataFrame, sales_staff: DataFrame, sales_branch: DataFrame,
                 country: DataFrame, sales_territory: DataFrame, retailer_contact: DataFrame, sites: DataFrame,
                 order_header: DataFrame, order_method: DataFrame, order_details: DataFrame, returned_item: DataFrame,
                 sales_target_data: DataFrame, retailer: DataFrame | None = None, retailer_headquarters: DataFrame | None = None,
                 code_list: DataFrame | None = None, product_forecast: DataFrame | None = None,
                 inventory_levels: DataFrame | None = None) -> dict[str, TableSource]:
    """The star's tables by name; retailers, forecasts and inventory only if their sources are given."""
    places = {"COUNTRY_CODE": country, "SALES_TERRITORY_CODE": sales_territory}
    targets = rename_columns(drop_columns_strict(sales_target_data, "RETAILER_NAME"), {"Id": "TARGET_id"})
    sources = [
        TableSource(retail.PRODUCT, product, {"PRODUCT_TYPE_CODE": product_type}),
        TableSource(retail.SALES_STAFF, sales_staff, {"SALES_BRANCH_CODE": sales_branch, **places}, with_full_name=True),
        TableSource(retail.RETAILER_CONTACT, retailer_contact, {"RETAILER_SITE_CODE": sites, **places}, with_full_name=True),
        TableSource(retail.ORDERS, order_header, {"ORDER_METHOD_CODE": order_method}),
        TableSource(retail.ORDER_DETAILS, order_details),
        TableSource(retail.RETURNS, returned_item),
        TableSource(retail.SALES_TARGET, targets),
    ]
    if retailer is not None:
        sources.append(TableSource(retail.FULL_RETAILER, retail.exclude_trial_columns(retailer),
                                   retail.retailer_lookups(retailer_headquarters, code_list)))
    if product_forecast is not None:
        sources.append(TableSource(retail.SALES_FORECAST, product_forecast))
    if inventory_levels is not None:
        sources.append(TableSource(retail.INVENTORY_LEVEL, inventory_levels.select(
            "PRODUCT_NUMBER", "INVENTORY_YEAR", "INVENTORY_MONTH", "INVENTORY_COUNT")))
    return {source.spec.name: source for source in sources}


def whole_star(inputs: retail.StarInputs, with_retailers: bool = True) -> dict[str, TableSource]:
    """All fifteen tables, retailers taken from the merged sites. Without them, the links to them stay pending."""
    i = inputs
    sites = materialize(retail.retailer_sites(i.retailer_site_sales, i.retailer_site_crm), "sites")
    out = star_sources(i.product, i.product_type, i.sales_staff, i.sales_branch, i.country, i.sales_territory, i.retailer_contact,
                       sites, i.order_header, i.order_method, i.order_details, i.returned_item, i.sales_target_data,
                       product_forecast=i.product_forecast, inventory_levels=i.inventory_levels)
    more = [(retail.COURSE, i.course), (retail.SATISFACTION_TYPE, i.satisfaction_type), (retail.RETURN_REASON, i.return_reason),
            (retail.TRAINING, i.training), (retail.SATISFACTION, i.satisfaction)]
    if with_retailers:
        more.append((retail.RETAILER, retail.placed_retailers(sites, i.nation, i.region)))
    return out | {spec.name: TableSource(spec, rows) for spec, rows in more}


# -- checking ------------------------------------------------------------------------------

def look_up(source: TableSource) -> DataFrame:
    """Every source row with the columns of its lookups, and the keys of those it lacks in ``_missing_lookups``."""
    flat, columns = source.rows, list(source.rows.columns)
    for key, lookup in source.lookups.items():
        flat = flat.join(broadcast_if_small(lookup.withColumn(f"found {key}", F.lit(True))), key, "left")
        columns += [c for c in lookup.columns if c != key]
    lacking = F.array(*(F.when(F.col(f"found {k}").isNull(), F.lit(k)) for k in source.lookups)).cast("array<string>")
    flat = flat.select(*columns, F.filter(lacking, lambda k: k.isNotNull()).alias(MISSING))
    return flat.withColumn("FULL_NAME", full_name("FIRST_NAME", "LAST_NAME")) if source.with_full_name else flat


def apply_rules(given: DataFrame, spec: TableSpec) -> tuple[list[Column], Column]:
    """Each column as its name's type, and the names of those that break a rule."""
    typed = [typed_column(f.name, f.dataType) for f in given.schema.fields]
    bad = F.array(*(F.when(t.broken | (t.value.isNull() if t.name in spec.required else F.lit(False)), F.lit(t.name)) for t in typed))
    return [t.value.alias(t.name) for t in typed], F.filter(bad, lambda name: name.isNotNull())


def check_rows(flat: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows with the table's columns typed, the names of those that break a rule, and the missing lookups.

    Rows that can't be stored also keep their values as given.
    """
    columns = conform(flat, spec).columns
    given = rename_by_vocabulary(flat, spec.vocabulary).select(*columns, MISSING)
    typed, broken = apply_rules(given.drop(MISSING), spec)
    out = F.when((F.size(broken) > 0) | (F.size(MISSING) > 0), F.struct(*columns))
    return given.select(*typed, out.alias(_SOURCE), broken.alias(REASONS), MISSING)


def require_keys(checked: DataFrame, spec: TableSpec) -> None:
    """Fails if a row that can be stored has no business key."""
    if spec.business_key and sound_rows(checked).where(F.col(spec.business_key).isNull()).limit(1).count():
        raise BusinessKeyError(f"{spec.name}: business key {spec.business_key} holds NULL values")


def key_rows(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """The checked rows, staged with surrogate keys from 1 in the order of the columns; those that can't be stored come last."""
    columns, unsound = sound_rows(checked).columns, F.col(_SOURCE).isNotNull()
    aside = F.when(unsound, F.struct(_SOURCE, REASONS, MISSING))  # one NULL in most rows, which takes no room in a shuffle
    keyed = assign_surrogate_key(checked.select(*columns, unsound.alias(_LAST), aside.alias("aside")), spec.surrogate_key,
                                 [_LAST, *columns]).select(spec.surrogate_key, *columns, "aside.*")
    require_keys(keyed, spec)
    return keyed


def sound_rows(checked: DataFrame) -> DataFrame:
    """The rows that can be stored."""
    return checked.where(F.col(_SOURCE).isNull()).drop(_SOURCE, REASONS, MISSING)


def unsound_rows(checked: DataFrame) -> DataFrame:
    """The other rows, with their values as given."""
    return checked.where(F.col(_SOURCE).isNotNull()).select(f"{_SOURCE}.*", REASONS, MISSING)


def account_for_rows(sources: Mapping[str, TableSource]) -> DataFrame:
    """What becomes of the source rows of each table: table_name, outcome, column_name and rows.

    A row without one of its lookups counts as that, whatever else is wrong; column_name is the first column whose rule a
    quarantined row breaks. Fails with UnaccountedRows if a table's rows don't add up, as when a lookup holds a key twice.
    """
    def account(source: TableSource) -> list[tuple]:
        outcome = F.when(F.size(MISSING) > 0, NO_LOOKUP).when(F.size(REASONS) > 0, QUARANTINED).otherwise(STORED)
        checked = materialize(check_rows(look_up(source), source.spec), "checked").withColumn("outcome", outcome)
        require_keys(checked, source.spec)
        found = [(source.spec.name, *r) for r in checked.groupBy(
            "outcome", F.when(F.col("outcome") == QUARANTINED, F.get(REASONS, F.lit(0)))).agg(F.count("*")).collect()]
        if (total := sum(rows for *_, rows in found)) != (given := source.rows.count()):
            raise UnaccountedRows(f"{source.spec.name}: {given} source rows have {total} outcomes")
        return found

    spark = next(iter(sources.values())).rows.sparkSession
    with staged_copies(spark):
        found = run_concurrently([lambda s=s: account(s) for s in sources.values()])
    return spark.createDataFrame(sum(found, []), "table_name string, outcome string, column_name string, rows bigint")


# -- loading -------------------------------------------------------------------------------

def _highest_keys(store: TableSet, base: Version, rows: Mapping[str, DataFrame], spec: TableSpec, column: str) -> DataFrame:
    """The highest surrogate key for each business key of a parent, over stored and new rows."""
    columns = column, spec.surrogate_key
    known = [store.read(spec.name, base).select(*columns)] if base.parts(spec.name) else []
    known += [rows[spec.name].select(*columns)] if spec.name in rows else []
    both = known[0] if len(known) == 1 else known[0].union(known[1])
    return materialize(parent_keys(both, column, spec.surrogate_key), "parent-keys")


def parents_first(specs: Mapping[str, TableSpec]) -> list[list[str]]:
    """The tables in groups, each after those of its parents. Tables that are parents of each other share the last group."""
    left, groups = list(specs), []
    while left:
        ready = [name for name in left if not any(link.parent in left and link.parent != name for link in specs[name].links)]
        groups.append(ready or left)
        left = [name for name in left if name not in groups[-1]]
    return groups


def _append(store: TableSet, base: Version, prepare: Callable[[str], tuple[DataFrame, DataFrame] | None],
            specs: Mapping[str, TableSpec], load_id: str) -> Version:
    """The version after ``base`` with new rows linked and added, and waiting links resolved.

    ``prepare`` gives a table's new rows, with keys from 1, and those to set aside; None if there are neither. It is called
    when the table's turn comes, after its parents are written, so a load that stops has not worked on what comes later.
    """
    wanted = {(link.parent, link.parent_column or specs[link.parent].business_key)
              for spec in specs.values() for link in spec.links if link.parent in specs}
    rows, unsound, keys = {}, {}, {}

    def linked(df: DataFrame, spec: TableSpec) -> DataFrame:
        for link in spec.links:
            parent = keys.get((link.parent, link.parent_column or (specs[link.parent].business_key if link.parent in specs else "")))
            if parent is not None:
                df = link_to_keys(df, link.column, parent, link.name)
        return df

    def write(name: str) -> tuple[dict[str, list[Part]], dict]:
        spec, parts, schemas = specs[name], {}, {}
        names = [link.name for link in spec.links]
        waiting = [p for p in base.parts(name) if p.waiting]
        added = []
        if name in rows:
            new = init_link_placeholders(rows[name], [link.column for link in spec.links], names)
            new = _blank(store, base, spec, linked(new, spec))
            added, schemas[name] = store.write(name, new, load_id, spec.surrogate_key, names), new.schema
        if waiting:
            again = linked(store.read(name, base, waiting), spec)
            added += store.write(name, again, load_id, spec.surrogate_key, names)
        parts[name] = move_rows(base, name, waiting, added)
        if name in unsound:
            aside = set_aside(name)
            parts[aside] = [*base.parts(aside), *store.write(aside, _blank(store, base, spec, unsound[name]), load_id)]
            schemas[aside] = unsound[name].schema
        return parts, schemas

    tables, schemas = {}, {}
    for names in parents_first(specs):
        for name, new in zip(names, run_concurrently([lambda n=n: prepare(n) for n in names])):
            if new is not None:
                key = specs[name].surrogate_key
                rows[name], unsound[name] = new[0].withColumn(key, F.col(key) + base.last_key(name)), new[1]
        parents = [(p, c) for p, c in wanted if p in names and (base.parts(p) or p in rows)]
        keys |= zip(parents, run_concurrently([lambda p=p, c=c: _highest_keys(store, base, rows, specs[p], c) for p, c in parents]))
        for parts, found in run_concurrently([lambda n=n: write(n) for n in names]):
            tables |= parts
            schemas |= found
    return base.with_tables(tables, schemas, load_id)


def load_star(store: TableSet, sources: Mapping[str, TableSource], load_time: dt.datetime, refresh: bool = False,
              load_id: str | None = None) -> Version:
    """Adds the source rows to the stored star, or with ``refresh`` replaces it; all tables change at once.

    Keys go on after the stored ones (from 1 in a refresh), in the order of the columns. A link is the highest key of the
    parent's rows with that business key, 0 while there is none, NULL without a foreign key. Links of stored rows change only
    from 0. A load that was stopped can be run again, and one that is committed is skipped; ``load_id`` tells loads apart.
    """
    load_id = load_id or retail.load_id_for(load_time)
    specs = {name: source.spec for name, source in sources.items()}
    if load_id in store.current().loads:
        return store.current()
    with staged_copies(store.spark):
        @cache  # if another load is committed first, the rows are only linked again
        def prepare(name: str) -> tuple[DataFrame, DataFrame]:
            keyed = key_rows(check_rows(look_up(sources[name]), specs[name]), specs[name])
            valid = sound_rows(keyed)
            key, *columns = valid.columns
            return stamp_load_time(valid, load_time).select(key, "Timestamp", *columns), unsound_rows(keyed)

        def change(newest: Version) -> Version:
            base = newest
            if refresh:  # the star starts anew, but what is to be forgotten stays so
                kept = [forgotten(name) for name in specs if newest.parts(forgotten(name))]
                base = Version(newest.number, {t: newest.parts(t) for t in kept}, {t: newest.schemas[t] for t in kept}, newest.loads)
            return _append(store, base, prepare, specs, load_id)

        return store.load(load_id, change)


def forgotten(table: str) -> str:
    """Where it is kept whose values are erased from ``table``: business keys, each with the erased columns."""
    return f"{table} forgotten"


def _blank(store: TableSet, base: Version, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """``rows`` without the values that are to be forgotten."""
    if not base.parts(forgotten(spec.name)):
        return rows
    erased = store.read(forgotten(spec.name), base).select(F.col(spec.business_key).alias("forgotten key"), "erased")
    joined = rows.join(erased, F.col(spec.business_key) == F.col("forgotten key"), "left")
    return joined.select(*(F.when(~F.coalesce(F.array_contains("erased", c), F.lit(False)), F.col(f"`{c}`")).alias(c)
                           if c not in (spec.surrogate_key, spec.business_key) else F.col(c) for c in rows.columns))


def forget(store: TableSet, spec: TableSpec, keys: DataFrame, columns: Sequence[str]) -> Version:
    """Erases ``columns`` of the rows whose business key is in ``keys``, and deletes what still held their values.

    Rows set aside are erased too; keys and links stay. The erasure is remembered, so later loads of the same sources don't
    bring the values back. Only folders that this process wrote are deleted, and none that a reader has open.
    """
    name, key = forgotten(spec.name), spec.business_key
    with staged_copies(store.spark):
        wanted = keys.select(F.col(key).cast("bigint"), F.array(*map(F.lit, columns)).alias("erased")).where(F.col(key).isNotNull())

        def change(base: Version) -> Version:
            known = [store.read(name, base)] if base.parts(name) else []
            both = wanted if not known else wanted.union(known[0])
            merged = both.groupBy(key).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("erased")))).alias("erased"))
            noted = base.with_tables({name: store.write(name, merged, load_id)}, {name: merged.schema}, load_id)
            tables = {}
            for table, links in ((spec.name, [link.name for link in spec.links]), (set_aside(spec.name), [])):
                parts = list(base.parts(table))
                for part in base.parts(table):  # parts that hold none of the rows stay as they are
                    rows = store.read(table, base, [part])
                    if rows.join(merged, key, "left_semi").limit(1).count():
                        again = _blank(store, noted, spec, rows)
                        surrogate = spec.surrogate_key if table == spec.name else None
                        parts.remove(part)
                        parts += store.write(table, again, load_id, surrogate, links)
                tables[table] = parts
            return Version(noted.number, {**noted.tables, **{t: tuple(p) for t, p in tables.items()}}, noted.schemas, noted.loads)

        load_id = f"forget-{uuid.uuid4().hex[:12]}"
        version = store.load(load_id, change)
    store.clean_up()
    return version


def cut_long_text(aside: DataFrame) -> DataFrame:
    """Rows set aside, with text that is longer than its column allows cut to the first allowed characters."""
    text = [c for c, kind in aside.dtypes if kind == "string" and rule_for(c).max_length]
    return aside.withColumns({c: F.left(c, F.lit(rule_for(c).max_length)) for c in text})


def replay_set_aside(store: TableSet, specs: Mapping[str, TableSpec], load_time: dt.datetime,
                     correct: Callable[[DataFrame], DataFrame] = cut_long_text) -> Version:
    """Corrects the rows set aside and adds those that keep every rule now, as one more load of the star.

    The others stay set aside as they were. Without any row to add, nothing changes.
    """
    base = store.current()
    with staged_copies(store.spark):
        def prepare(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
            aside = store.read(set_aside(spec.name), base)
            typed, broken = apply_rules(correct(aside).drop(REASONS, MISSING), spec)
            checked = materialize(correct(aside.withColumn(_SOURCE, F.struct(*aside.columns))).select(
                *typed, _SOURCE, ((F.size(broken) == 0) & (F.size(MISSING) == 0)).alias("sound")), "replayed")
            valid = checked.where("sound").drop(_SOURCE, "sound")
            keyed = stamp_load_time(assign_surrogate_key(valid, spec.surrogate_key, valid.columns), load_time)
            return (keyed.select(spec.surrogate_key, "Timestamp", *valid.columns),
                    checked.where("NOT sound").select(f"{_SOURCE}.*"))

        given = {name: spec for name, spec in specs.items() if base.parts(set_aside(name))}
        prepared = dict(zip(given, run_concurrently([lambda s=s: prepare(s) for s in given.values()])))
        if not any(run_concurrently([lambda r=rows: r.limit(1).count() for rows, _ in prepared.values()])):
            return base
        emptied = Version(base.number, {t: p for t, p in base.tables.items() if t not in map(set_aside, given)}, base.schemas, base.loads)
        return store.commit(_append(store, emptied, prepared.get, specs, f"replay-{retail.load_id_for(load_time)}"))


def build_star_schema(inputs: retail.StarInputs, load_time: dt.datetime, store: TableSet,
                      with_retailers: bool = True) -> dict[str, DataFrame]:
    """Replaces the stored star by one of all source rows; returns its tables."""
    with staged_copies(store.spark):
        sources = whole_star(inputs, with_retailers)
        version = load_star(store, sources, load_time, refresh=True)
    return {name: store.read(name, version) for name in sources}


# -- reports -------------------------------------------------------------------------------

def stored_links(store: TableSet, version: Version, specs: Sequence[TableSpec]) -> DataFrame:
    """A row for each stored row and link column: table_name, key, Timestamp, business_key, link_column, foreign_key, link.

    Tables without links give one row with NULLs for each of theirs.
    """
    parts = []
    for spec in specs:
        one = [(F.lit(link.name), F.col(link.column), F.col(link.name)) for link in spec.links] or [(F.lit(None),) * 3]
        links = F.array(*(F.struct(name.cast("string").alias("link_column"), key.cast("bigint").alias("foreign_key"),
                                   link.cast("bigint").alias("link")) for name, key, link in one))
        rows = store.read(spec.name, version).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.surrogate_key).alias("key"), "Timestamp",
            F.col(spec.business_key).alias("business_key"), F.inline(links))
        parts.append(rows)
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def star_totals(store: TableSet, version: Version, specs: Sequence[TableSpec]) -> DataFrame:
    """A row for each table: its rows, the newest load time in it, and how many links are resolved and pending."""
    parts = []
    for spec in specs:
        links = [F.col(link.name) for link in spec.links]
        resolved = sum((F.when(c > 0, 1).otherwise(0) for c in links), F.lit(0))
        pending = sum((F.when(c == 0, 1).otherwise(0) for c in links), F.lit(0))
        parts.append(store.read(spec.name, version).agg(
            F.count("*").alias("rows"), F.max("Timestamp").alias("load_time"),
            F.coalesce(F.sum(resolved), F.lit(0)).alias("resolved"), F.coalesce(F.sum(pending), F.lit(0)).alias("pending"))
            .select(F.lit(spec.name).alias("table_name"), "rows", "load_time", "resolved", "pending"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def replay_report(store: TableSet, before: Version, after: Version, specs: Sequence[TableSpec],
                  awaits_lookups: Sequence[str] = ()) -> DataFrame:
    """A row for each table: rows stored before, replayed, still quarantined, and links of earlier rows resolved since.

    Rows without a lookup count as quarantined only for the tables in ``awaits_lookups``.
    """
    def report(spec: TableSpec) -> tuple:
        stored, last = sum(p.rows for p in before.parts(spec.name)), before.last_key(spec.name)
        pending = sum((F.when(F.col(link.name) == 0, 1).otherwise(0) for link in spec.links), F.lit(0))
        waiting = [store.read(spec.name, version).where(F.col(spec.surrogate_key) <= last).agg(F.coalesce(F.sum(pending), F.lit(0)))
                   .first()[0] for version in ((before, after) if spec.links else ())]
        aside = store.read(set_aside(spec.name), after)
        left = aside.count() if spec.name in awaits_lookups else aside.where(F.size(MISSING) == 0).count()
        return (spec.name, stored, sum(p.rows for p in after.parts(spec.name)) - stored, left, waiting[0] - waiting[1] if waiting else 0)

    return store.spark.createDataFrame(run_concurrently([lambda s=s: report(s) for s in specs]),
                                       "table_name string, stored bigint, replayed bigint, still_quarantined bigint, relinked bigint")
