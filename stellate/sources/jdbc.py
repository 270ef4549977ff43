"""Publishing stored tables to an external relational database over JDBC.

Rows are inserted in parallel (``numPartitions`` connections, ``batchsize`` rows per
batch) into a staging table; a single statement on one connection then moves them
into the target inside one transaction, so each table is committed once and readers
of the target never see a partial table. Column types come from the name suffixes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType, TimestampNTZType,
                               TimestampType)

from stellate.vocabulary import SUFFIX_RULES


def jdbc_type(name: str, dtype) -> str | None:
    """The database column type for a stored column, or None where the database's own default serves: long text.

    Only names that Spark's schema parser knows may be passed on, so floating-point columns are DOUBLE.
    """
    suffix = name.rsplit("_", 1)[-1] if "_" in name else ""
    rule = SUFFIX_RULES.get(suffix)
    if isinstance(dtype, StringType):
        if rule is not None and rule.max_length is not None:
            return f"VARCHAR({rule.max_length})"
        return None
    if isinstance(dtype, LongType):
        return "BIGINT"
    if isinstance(dtype, IntegerType):
        return "INTEGER"
    if isinstance(dtype, DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return "TIMESTAMP"
    return "DOUBLE"


def column_types(df: DataFrame) -> str:
    """The column types to set when a table is created, for the columns that need one."""
    typed = ((f.name, jdbc_type(f.name, f.dataType)) for f in df.schema.fields)
    return ", ".join(f"`{name}` {kind}" for name, kind in typed if kind)


def publish_plan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, database type and the table's row count."""
    parts = []
    for name, df in tables.items():
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"),
                                  F.lit(f.name).alias("column_name"),
                                  F.lit(jdbc_type(f.name, f.dataType)).cast("string").alias("jdbc_type"))
                         for i, f in enumerate(df.schema.fields)])
        counted = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.inline(rows), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_table(spark: SparkSession, df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                  batch_size: int = 10_000, partitions: int = 8) -> None:
    """Loads ``df`` into ``table``: parallel inserts into a staging table, then one committed move."""
    staging = f"{table}_staging"
    props = dict(properties)
    (df.repartition(partitions).write.mode("overwrite")
     .option("createTableColumnTypes", column_types(df))
     .option("batchsize", batch_size).option("numPartitions", partitions)
     .jdbc(url, staging, properties=props))
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        exists = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        if exists:
            stmt.executeUpdate(f"DELETE FROM {table}")
        else:
            stmt.executeUpdate(f"CREATE TABLE {table} AS SELECT * FROM {staging} WHERE 1 = 0")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                   properties: Mapping[str, str], batch_size: int = 10_000, partitions: int = 8) -> None:
    """Publishes every table, one commit per table."""
    for name, df in tables.items():
        publish_table(spark, df, url, name, properties, batch_size, partitions)
