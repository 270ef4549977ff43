"""Three-state links from a child table to its parent's surrogate keys.

A link column holds NULL when the child has no foreign key, 0 while the parent is
unknown, and the parent's surrogate key once resolved. The parent side is first
reduced to one row per business key (a grouped aggregate, combined map-side), so
the join never multiplies child rows and the row count never changes. The join
itself is left to the planner: AQE broadcasts the reduced side when its measured
size is small and otherwise runs a sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__parent_key"
_SK = "__parent_sk"


def parent_keys(parent: DataFrame, business_key: str, surrogate_key: str,
                newest_by: str | None = None) -> DataFrame:
    """(business key, surrogate key) with one row per business key.

    Without ``newest_by`` the highest surrogate key wins; with it, the row with the
    newest ``newest_by`` value, then the highest key.
    """
    rows = parent.where(F.col(f"`{business_key}`").isNotNull())
    if newest_by is None:
        best = F.max(F.col(f"`{surrogate_key}`"))
    else:
        best = F.max(F.struct(F.col(f"`{newest_by}`"), F.col(f"`{surrogate_key}`")))[surrogate_key]
    return rows.groupBy(F.col(f"`{business_key}`").alias(_KEY)).agg(best.cast("bigint").alias(_SK))


def link_surrogate(child: DataFrame, column: str, parent: DataFrame, business_key: str,
                   surrogate_key: str, link_name: str | None = None,
                   newest_by: str | None = None) -> DataFrame:
    """Adds (or replaces) the link of ``column``: parent key, 0 when unmatched, NULL without a key.

    Equality is plain: a NULL key matches nothing.
    """
    link_name = link_name or f"SK_{column}"
    keys = parent_keys(parent, business_key, surrogate_key, newest_by)
    base = child.drop(link_name) if link_name in child.columns else child
    joined = base.join(keys, F.col(f"`{column}`") == F.col(_KEY), "left")
    link = F.when(F.col(f"`{column}`").isNotNull(), F.coalesce(F.col(_SK), F.lit(0))).cast("bigint")
    return joined.select(*[F.col(f"`{c}`") for c in base.columns], link.alias(link_name))


def link_to_keys(child: DataFrame, column: str, keys: DataFrame, link_name: str) -> DataFrame:
    """Sets the links of ``column`` that are 0 from ``keys`` (see ``parent_keys``); others never move."""
    joined = child.join(keys, F.col(f"`{column}`") == F.col(_KEY), "left")
    current = F.col(f"`{link_name}`")
    link = F.when(current == 0, F.coalesce(F.col(_SK), F.lit(0))).otherwise(current).cast("bigint")
    return joined.select(*(link.alias(c) if c == link_name else F.col(f"`{c}`") for c in child.columns))


def link_self(df: DataFrame, column: str, business_key: str, surrogate_key: str,
              link_name: str | None = None, newest_by: str | None = None) -> DataFrame:
    """Links ``column`` to ``business_key`` of the same table, one hop (staff to manager)."""
    return link_surrogate(df, column, df, business_key, surrogate_key, link_name, newest_by)


def relink_pending(df: DataFrame, column: str, link_name: str, parent: DataFrame, business_key: str,
                   surrogate_key: str, newest_by: str | None = None) -> DataFrame:
    """Sets again only links equal to 0; resolved (above 0) and NULL links never move.

    Relinking twice gives the same table as relinking once.
    """
    return link_to_keys(df, column, parent_keys(parent, business_key, surrogate_key, newest_by), link_name)
