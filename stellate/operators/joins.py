"""Lookup joins.

A lookup join is an inner equi-join on one shared name. Names that both sides carry
besides the key are kept with side suffixes; an output-name clash fails before the
plan runs. Fixed lookup tables are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at most this many rows are broadcast; larger ones are left to the planner.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unhinted."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(left: DataFrame, right: DataFrame, on: str, null_safe: bool = True,
                suffixes: tuple[str, str] = ("_x", "_y"), how: str = "inner",
                key_first: bool = True) -> DataFrame:
    """Joins on the shared column ``on``; the key appears once.

    The key comes first, or with ``key_first=False`` stays where the left table has it,
    followed by the right table's other columns. With ``null_safe`` a NULL key matches
    a NULL key. Other shared names get the side suffixes; a resulting duplicate name fails.
    """
    if on not in left.columns or on not in right.columns:
        raise KeyError(f"{on} must be a column of both tables")
    shared = (set(left.columns) & set(right.columns)) - {on}
    lnames = [c + suffixes[0] if c in shared else c for c in left.columns if c != on]
    rnames = [c + suffixes[1] if c in shared else c for c in right.columns if c != on]
    out = [on] + lnames + rnames
    lowered = [c.lower() for c in out]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"joining on {on} gives duplicate column names")
    lkey, rkey = "__left_key", "__right_key"
    lsel = left.select(F.col(f"`{on}`").alias(lkey),
                       *[F.col(f"`{c}`").alias(n) for c, n in zip([c for c in left.columns if c != on], lnames)])
    rsel = right.select(F.col(f"`{on}`").alias(rkey),
                        *[F.col(f"`{c}`").alias(n) for c, n in zip([c for c in right.columns if c != on], rnames)])
    cond = lsel[lkey].eqNullSafe(rsel[rkey]) if null_safe else lsel[lkey] == rsel[rkey]
    joined = lsel.join(rsel, cond, how)
    key = F.coalesce(F.col(lkey), F.col(rkey)) if how in ("full", "outer", "right") else F.col(lkey)
    if key_first:
        return joined.select(key.alias(on), *lnames, *rnames)
    position = left.columns.index(on)
    cols = [F.col(f"`{n}`") for n in lnames]
    cols.insert(position, key.alias(on))
    return joined.select(*cols, *[F.col(f"`{n}`") for n in rnames])
