"""Lines that earlier documents hold already are dropped, batch by batch.

The hashes of all lines seen so far lie in sorted runs: Parquet folders, bucketed by hash, none of which holds a hash of
another. A new batch is anti-joined with each run; what no run holds becomes a run of its own. When a level has
``RUNS_PER_LEVEL`` runs they are merged into one of the next level, so few runs have to be joined however many batches came.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stellate.session import new_work_path

#: Shorter lines, counted in characters without outer white space, are never dropped.
LEAST_LENGTH = 10
RUNS_PER_LEVEL = 3
#: Parts into which a whole table is cut, by document id.
BATCHES = 6
WHITE = " \t\n\x0b\f\r"
HASH = ["first hash", "second hash"]


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _text_hash() -> Column:
    return F.xxhash64("text")


def line_hashes(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """A row for each line that is long enough: doc_id, the text's hash, the line's place from 0 and two hashes of its key.

    The key is the line without outer white space, A to Z in lower case. Rows without doc_id give none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce("text", F.lit(""))
    # lower() also changes other letters, but not in a text of single-byte characters, for which it is much faster
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    lines = documents.where("doc_id IS NOT NULL").select(
        "doc_id", _text_hash().alias("text hash"), F.posexplode(F.split(lowered, "\n", -1)).alias("line", "key"))
    key = F.btrim("key", F.lit(WHITE))
    return lines.where(F.char_length(key) >= least_length).select(
        "doc_id", "text hash", "line", F.xxhash64(key).alias(HASH[0]), F.xxhash64(F.lit(1), key).alias(HASH[1]))


class SeenLines:
    """The line hashes of all batches so far, each with the smallest document id of the batch that brought it."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _write(self, rows: DataFrame) -> DataFrame:
        """A run, written with a file for each bucket. The catalog needs its name only until it is read back."""
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", new_work_path(self.spark, "line-runs")).saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds the hashes of a batch that are in no run yet, and returns them with their documents."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run, HASH, "left_anti")
        fresh = run = self._write(fresh)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.runs_per_level:
                break
            self.levels[level], run = [], self._write(reduce(DataFrame.union, self.levels[level]))
        return fresh


def repeated_lines(lines: DataFrame, seen: SeenLines) -> DataFrame:
    """The rows of ``lines`` (see ``line_hashes``) to drop; the batch's new hashes are added to ``seen``.

    A line stays in the smallest document id of the batch that first holds it, as often as it stands there. The join
    includes the document, so a line that very many documents share is spread over all tasks.
    """
    return lines.join(seen.add(lines), [*HASH, "doc_id"], "left_anti")


def drop_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` without the lines in ``dropped`` (doc_id, text hash, line), and ``n_lines`` and ``n_dropped``.

    ``text`` becomes the other lines joined by line feeds; where nothing is dropped it stays as it is, also NULL. Columns
    named like the new ones are replaced.
    """
    places = dropped.groupBy(F.col("doc_id").alias("dropped id"), F.col("text hash").alias("dropped hash")).agg(
        F.collect_set("line").alias("places"))
    rows = documents.drop("n_lines", "n_dropped")
    joined = rows.join(places, (F.col("doc_id") == F.col("dropped id")) & (_text_hash() == F.col("dropped hash")), "left")
    count = F.size(_lines())
    kept = F.array_except(F.sequence(F.lit(0), count - 1), "places")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("all lines"), i)), "\n"))
    return (joined.withColumn("all lines", _lines())
            .select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in rows.columns),
                    count.cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped")))


def dedup_lines(documents: DataFrame, batches: int = BATCHES, least_length: int = LEAST_LENGTH,
                runs_per_level: int = RUNS_PER_LEVEL) -> DataFrame:
    """``drop_lines`` over a whole table, worked through in ``batches`` of ascending ids.

    A long enough line that several documents hold stays in that of the smallest id only. Rows without id keep all lines;
    repeated rows lose the same lines. An empty table stays empty.
    """
    spark = documents.sparkSession
    shares = [F.lit(i / batches) for i in range(1, batches)]
    cuts = documents.agg(F.percentile_approx("doc_id", F.array(*shares), 10_000)).first()[0] if shares else None
    batch = sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in sorted(set(cuts or []))), F.lit(0))
    path = new_work_path(spark, "line-hashes")
    line_hashes(documents, least_length).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    # with a declared schema, since a table without long lines leaves no file to read it from
    hashes = spark.read.schema(f"doc_id {dict(documents.dtypes)['doc_id']}, `text hash` long, line int, "
                               "`first hash` long, `second hash` long, batch int").parquet(path)
    seen = SeenLines(spark, runs_per_level)
    dropped = [repeated_lines(hashes.where(F.col("batch") == number).drop("batch"), seen)
               for number in range(len(set(cuts or [])) + 1)]
    return drop_lines(documents, reduce(DataFrame.union, dropped))


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: its lines, how many other documents hold already, and the hash of what is left."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
