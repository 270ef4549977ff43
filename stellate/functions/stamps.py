"""Load stamps and link placeholders added to every row of a load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_load_time(df: DataFrame, load_time: dt.datetime, column: str = "Timestamp") -> DataFrame:
    """Adds one non-NULL load time, the same for every row of the run."""
    if load_time is None:
        raise ValueError("a load needs a load time")
    return df.withColumn(column, F.lit(load_time).cast("timestamp_ntz"))


def link_column_name(column: str) -> str:
    return f"SK_{column}"


def init_link_placeholders(df: DataFrame, columns: Sequence[str],
                           names: Sequence[str] | None = None) -> DataFrame:
    """Adds a link column per foreign key: 0 while the key awaits its parent, NULL without a key."""
    names = list(names) if names is not None else [link_column_name(c) for c in columns]
    return df.withColumns({
        name: F.when(F.col(f"`{col}`").isNotNull(), F.lit(0).cast("bigint")).cast("bigint")
        for col, name in zip(columns, names)
    })
