"""Texts that share most of their five-word shingles, found with a MinHash LSH forest and verified exactly.

Every text gets a MinHash signature, cut into one sorted prefix trie per tree. Texts that share a prefix of full depth
are candidates. The matched prefixes are then shortened, one hash at a time, until the share of documents expected to
be still without their partner is small enough. Candidates that hang together form a cluster; inside a cluster the
shingle sets of all texts are compared exactly, block by block, so a text's links are complete even where thousands
of near copies meet. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stellate.llm.words import shingles, slices
from stellate.operators.components import connected_components
from stellate.session import materialize

SIMILARITY = 0.8
TREES, DEPTH, LEAST_DEPTH = 16, 6, 3
TARGET_RECALL = 0.999
#: Shingles and texts that one block of a cluster holds at most on average; two blocks are in memory at a time, and a number
#: for each pair of their texts.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2500

_RANDOM = np.random.default_rng(41)
_FLIPS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``TREES * DEPTH`` minima per text; texts without shingles get zeros."""
    out = np.zeros((len(bounds) - 1, TREES * DEPTH), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(TREES * DEPTH):
            out[filled, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], bounds[filled])
    return out


def sign_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (equal for equal texts; NULL counts as empty), shingle count and signature of each row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                hashes, bounds = shingles(part["text"])
                flat = pa.array(minhashes(hashes, bounds).view(np.int32).ravel())
                signature = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * TREES * DEPTH, flat)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.diff(bounds)), signature],
                    ["doc_id", "text_key", "n_shingles", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _keyed(documents).select("doc_id", "text_key", "text").mapInArrow(
        sign, f"doc_id {kind}, text_key long, n_shingles long, signature array<int>")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def _matches(texts: DataFrame, depth: int) -> DataFrame:
    """Texts that share a prefix of ``depth`` hashes in some tree, each with the smallest text of that prefix."""
    prefixes = texts.select("text_key", F.posexplode(F.expr(
        f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, slice(signature, t * {DEPTH} + 1, {depth})))"))
        .alias("tree", "prefix"))
    shared = (prefixes.groupBy("tree", "prefix").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("other"))
              .where("hub < other").drop("other"))
    return prefixes.join(shared, ["tree", "prefix"]).select("tree", "text_key", "hub")


def expected_recall(matches: DataFrame, depth: int) -> float:
    """The share of matchable texts that were matched, estimated from how many trees found each.

    Texts found by one tree only and by just two tell how many no tree has found (Chao's estimate). If none was found
    at all, it is the chance that a pair of the least similarity would have been.
    """
    trees = matches.groupBy("text_key").agg(F.count("*").alias("n"))
    found, once, twice = trees.agg(F.count("*"), F.count_if(F.expr("n = 1")), F.count_if(F.expr("n = 2"))).first()
    missed = (TREES - 1) / TREES * once * (once - 1) / (2 * (twice + 1))
    return found / (found + missed) if found else 1 - (1 - SIMILARITY ** depth) ** TREES


def candidate_clusters(texts: DataFrame, target_recall: float = TARGET_RECALL) -> DataFrame:
    """``text_key`` and ``cluster`` of all texts with a candidate partner (``texts``: one row per text, signed)."""
    texts = texts.where("n_shingles > 0")
    for depth in range(DEPTH, LEAST_DEPTH - 1, -1):
        matches = materialize(_matches(texts, depth), "matches")
        if expected_recall(matches, depth) >= target_recall:
            break
    return (connected_components(matches.select("text_key", "hub"), "text_key", "hub")
            .select(F.col("node").alias("text_key"), F.col("component").alias("cluster")))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` has in common with each of ``right``."""
    sets = left + right
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    useful = np.flatnonzero(seen > 1)
    place = np.full(len(values), -1)
    place[useful] = np.arange(len(useful))
    place = place[column]
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 8_000_000 // len(sets))
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(0, len(useful) + width, width))
    for first, last, start in zip(edges[:-1], edges[1:], range(0, len(useful), width), strict=False):
        has = np.zeros((len(sets), width), np.float32)
        has[row[order[first:last]], place[order[first:last]] - start] = 1
        out += has[:len(left)] @ has[len(left):].T
    return out


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sets whose Jaccard similarity is at least ``similarity``."""
    both = shared_counts(left, right).astype(np.float64)
    sizes = np.add.outer([len(s) for s in left], [len(s) for s in right]) - both
    return np.nonzero(both >= similarity * sizes - 1e-9)


def _link_block(keys: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], first: int, second: int,
                similarity: float) -> pa.RecordBatch:
    """For each text of two blocks its number of links between them, and a partner that leads to its group."""
    if first == second:
        a, b = similar_pairs(sets, sets, similarity)
        a, b = a[a != b], b[a != b]
        mine, theirs = keys[a], keys[b]
    else:
        one, two = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
        if not len(one) or not len(two):
            return _links(keys[:0], keys[:0], keys[:0])
        a, b = similar_pairs([sets[i] for i in one], [sets[i] for i in two], similarity)
        mine, theirs = np.r_[keys[one[a]], keys[two[b]]], np.r_[keys[two[b]], keys[one[a]]]
    order = np.lexsort((theirs, mine))
    linked, start, count = np.unique(mine[order], return_index=True, return_counts=True)
    least = theirs[order][start]
    return _links(linked, count, _roots(linked, mine, theirs) if len(linked) else least)


def _roots(linked: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The smallest key that each linked key reaches over the given links."""
    a, b = np.searchsorted(linked, mine), np.searchsorted(linked, theirs)
    root = np.arange(len(linked))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            return linked[root]
        root = least


def _links(keys: np.ndarray, counts: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
                                       pa.array(roots, pa.int64())], ["text_key", "n_links", "root"])


def verify_clusters(documents: DataFrame, texts: DataFrame, clusters: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``text_key``, ``n_links`` and ``root`` for texts with a verified partner, a row for each pair of blocks.

    A cluster is split into as many blocks as its shingles and texts need, and each pair of blocks is compared by a task.
    """
    sized = clusters.join(texts.select("text_key", "n_shingles"), "text_key")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS))
                                          .cast("int").alias("blocks"))
    placed = sized.join(blocks, "cluster").select(
        "text_key", "cluster", "blocks", F.expr("pmod(hash(text_key), blocks)").alias("block"))
    wanted = (_keyed(documents).groupBy("text_key").agg(F.first("text").alias("text"))).join(placed, "text_key")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                hashes, bounds = shingles(part["text"])
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("text_key", "cluster", "blocks", "block")), pa.array(sets, pa.binary())],
                    ["text_key", "cluster", "blocks", "block", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, keys, own, sets = None, [], [], []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("cluster", "first", "second", "text_key", "block", "shingles")]
            for cluster, first, second, key, block, data in zip(*columns, strict=True):
                if (cluster, first, second) != unit:
                    if len(keys) > 1:
                        yield _link_block(np.array(keys), np.array(own), sets, unit[1], unit[2], similarity)
                    unit, keys, own, sets = (cluster, first, second), [], [], []
                keys.append(key)
                own.append(block)
                sets.append(np.frombuffer(data, np.uint64))
        if len(keys) > 1:
            yield _link_block(np.array(keys), np.array(own), sets, unit[1], unit[2], similarity)

    paired = (wanted.select("text_key", "cluster", "blocks", "block", "text")
              .mapInArrow(shingle_sets, "text_key long, cluster long, blocks int, block int, shingles binary")
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("text_key", "cluster", "block", "shingles", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second")))
    return (paired.repartition("cluster", "first", "second").sortWithinPartitions("cluster", "first", "second")
            .mapInArrow(compare, "text_key long, n_links long, root long"))


def link_similar_texts(documents: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The signed rows of ``documents``, and ``text_key``, ``n_links``, ``class_key`` of texts with a similar partner."""
    signed = materialize(sign_texts(documents), "signatures")
    texts = materialize(signed.drop("doc_id").dropDuplicates(["text_key"]), "texts")
    links = materialize(verify_clusters(documents, texts, candidate_clusters(texts), similarity), "similar")
    classes = connected_components(links, "text_key", "root")
    counts = links.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    return signed, (counts.join(classes, counts.text_key == classes.node)
                    .select("text_key", "n_links", F.col("component").alias("class_key")))


def group_similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class) and ``n_links``.

    Documents are of one class if their texts are equal or linked over similar texts. ``n_links`` counts the other
    texts with a similarity of at least ``similarity``; copies of one text count once. A text of one to four words is
    one shingle. Texts without words are alike only if equal (NULL counts as empty). A class whose members all lack
    an id has a NULL ``class_id``. Repeated rows are returned as often as they occur.
    """
    signed, linked = link_similar_texts(documents, similarity)
    rows = materialize(signed.select("doc_id", "text_key").join(linked, "text_key", "left")
                       .select("doc_id", F.coalesce("class_key", "text_key").alias("class_key"),
                               F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    least = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return rows.join(least, "class_key").select("doc_id", "class_id", "n_links")


def keep_one_of_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of similar texts, with all its columns: that of the smallest id."""
    signed, linked = link_similar_texts(documents, similarity)
    per_text = signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    chosen = (per_text.join(linked, "text_key", "left")
              .groupBy(F.coalesce("class_key", "text_key").alias("class_key"))
              .agg(F.min_by("text_key", F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("text_key")))
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    copies = (documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "doc_id", row.alias("row"))
              .groupBy("text_key").agg(F.min_by("row", F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("row")))
    return copies.join(chosen, "text_key").select("row.*")


def find_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return group_similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
