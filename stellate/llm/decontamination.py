"""Finds benchmark items inside documents, also where a few words differ.

For every item a document is read through a window that holds as many five-word shingles as the item. Windows get a
64-bit SimHash. Fingerprints within ``RADIUS`` bits of the item's are found over blocks of 13 bits: if two fingerprints
differ in at most ``RADIUS`` bits, some block differs in at most ``RADIUS // BLOCKS`` bits, so a table of close block
values per item misses none. Each candidate window is then compared with the item shingle by shingle, repeats included.
Windows that share no shingle with any item cannot be similar and get no fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stellate.llm.words import shingles, slices

SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, RADIUS = 5, 13, 19
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 2000
_BITS = np.arange(64, dtype=np.uint64)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each of ``starts`` on; every occurrence weighs one."""
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    ones = votes[starts + size] > votes[starts]
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()


def block_values(prints: np.ndarray, block: int) -> np.ndarray:
    return ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


class SameSizeItems:
    """Items with equally many shingles, and for each block value which of them come close to it."""

    def __init__(self, numbers: list[int], sets: list[np.ndarray]):
        self.numbers = numbers
        self.counts = [Counter(s.tolist()) for s in sets]
        self.size = len(sets[0])
        self.prints = np.array([fingerprints(s, np.zeros(1, np.int64), self.size)[0] for s in sets], np.uint64)
        values = np.arange(1 << BLOCK_BITS)[:, None]
        self.close = [np.bitwise_count(values ^ block_values(self.prints, b)) <= RADIUS // BLOCKS
                      for b in range(BLOCKS)]

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (fingerprint, item) positions within ``RADIUS`` bits."""
        near = np.zeros((len(prints), len(self.prints)), bool)
        for b in range(BLOCKS):
            near |= self.close[b][block_values(prints, b)]
        at, item = np.nonzero(near)
        within = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
        return at[within], item[within]


class ItemIndex:
    """The items of one pass; texts are searched by ``find``."""

    def __init__(self, texts: list[str | None], similarity: float = SIMILARITY):
        hashes, bounds = shingles(pa.array(texts, pa.string()))
        sets = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.similarity = similarity
        sizes = np.diff(bounds)
        self.groups = [SameSizeItems(same.tolist(), [sets[i] for i in same])
                       for size in np.unique(sizes[sizes > 0]) for same in [np.flatnonzero(sizes == size)]]
        pairs = sorted((h, g) for g, group in enumerate(self.groups) for h in set().union(*group.counts))
        self.shingles = np.array([h for h, _ in pairs], np.uint64)
        self.group_of = np.array([g for _, g in pairs], np.int64)
        self.known = np.zeros(1 << 20, bool)
        self.known[(self.shingles >> np.uint64(44)).astype(np.int64)] = True

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """(text, item, first shingle, shingles, similarity) of the best window for each item found in a text."""
        hashes, bounds = shingles(texts)
        hits = np.flatnonzero(self.known[(hashes >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.shingles, hashes[hits])
        last = np.searchsorted(self.shingles, hashes[hits], "right")
        hits, first, last = hits[last > first], first[last > first], last[last > first]
        of = np.searchsorted(bounds, hits, "right") - 1
        found = []
        for text in np.unique(of):
            mine = np.flatnonzero(of == text) if len(of) < 64 else np.arange(*np.searchsorted(of, [text, text + 1]))
            own = hashes[bounds[text]:bounds[text + 1]]
            groups = np.concatenate([self.group_of[first[k]:last[k]] for k in mine])
            places = np.repeat(hits[mine] - bounds[text], (last - first)[mine])
            for g in np.unique(groups):
                found += [(int(text), *best) for best in self._search(own, places[groups == g], self.groups[g])]
        return found

    def _search(self, own: np.ndarray, hits: np.ndarray, group: SameSizeItems) -> Iterator[tuple]:
        size = min(group.size, len(own))
        touched = np.zeros(len(own) + 1, np.int32)
        np.add.at(touched, np.maximum(hits - size + 1, 0), 1)
        np.add.at(touched, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(touched[:len(own) - size + 1]) > 0)
        begin, end = starts[0], starts[-1] + size
        at, item = group.candidates(fingerprints(own[begin:end], starts - begin, size))
        best: dict[int, tuple[float, int]] = {}
        for a, i in zip(starts[at].tolist(), item.tolist(), strict=True):
            common = sum((Counter(own[a:a + size].tolist()) & group.counts[i]).values())
            alike = common / (size + group.size - common)
            if alike >= self.similarity - 1e-9 and alike > best.get(i, (0.0, 0))[0]:
                best[i] = alike, a
        for i, (alike, a) in best.items():
            yield group.numbers[i], a, size, alike


def _passes(benchmark: DataFrame, similarity: float) -> Iterator[tuple[ItemIndex, list]]:
    """The benchmark in parts of bounded size, each with its item ids."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    parts = max(1, -(-items.count() // ITEMS_PER_PASS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield ItemIndex([r["text"] for r in rows], similarity), [r["item_id"] for r in rows]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """A row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    The words (counted from 0) are those of the window most similar to the item. A document shorter than the item is
    compared as a whole. Items of one to four words are found only as a whole text; items without words, and NULL texts,
    match nothing. Repeated document rows are reported each; items repeated under one id once.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType

    def search(index: ItemIndex, ids: list):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, j in slices(batch["text"]):
                    part = batch.slice(i, j - i)
                    found = index.find(part["text"])
                    rows, items, starts, sizes, alike = zip(*found, strict=True) if found else ([],) * 5
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(rows, pa.int64())),
                         pa.array([ids[k] for k in items], to_arrow_type(item_type)),
                         pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(alike, pa.float64())],
                        ["doc_id", "item_id", "first_word", "n_words", "similarity"])
        return run

    out = None
    for index, ids in _passes(benchmark, similarity):
        part = documents.select("doc_id", "text").mapInArrow(
            search(index, ids), f"doc_id {kind}, item_id {item_type.simpleString()}, first_word long, n_words long, "
                                "similarity double")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("n_words", F.col("n_words") + 4)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    def clean(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, j in slices(batch["text"]):
                    part = batch.slice(i, j - i)
                    keep = np.ones(len(part), bool)
                    keep[[f[0] for f in index.find(part["text"])]] = False
                    yield part.filter(pa.array(keep))
        return run

    for index, _ in _passes(benchmark, similarity):
        documents = documents.mapInArrow(clean(index), documents.schema)
    return documents


def find_contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Looks for the items of the ``benchmark`` table in every document."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
