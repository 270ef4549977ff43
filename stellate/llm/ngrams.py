"""Hashed word and character n-grams of texts, for linear models fitted on a sample and applied to every text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.linear import SparseRows
from stellate.llm.words import hash_spans, text_bytes, windows, word_bounds

BITS = 16
FAMILIES = 3
#: Width of the weight vector: words, word pairs and four-byte runs have a region each.
WIDTH = FAMILIES << BITS
#: Frequencies are small numbers; this brings them to a range that suits gradient steps.
SCALE = 100.0
FEATURES = "index array<int>, value array<float>"


@dataclass
class Family:
    """Feature numbers in text order; those of text i are at ``first[i]`` to ``last[i]``."""

    index: np.ndarray
    first: np.ndarray
    last: np.ndarray


def families(texts: pa.Array) -> list[Family]:
    """Hashed words, word pairs and four-byte runs of each text (A-Z kept apart from a-z)."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds)
    words = hash_spans(data, starts, ends)
    at = np.searchsorted(starts, bounds)
    shift = np.uint64(64 - BITS)
    region = 1 << BITS
    out = [Family((words >> shift).astype(np.int64), at[:-1], at[1:])]
    pairs = (windows(words, 2) >> shift).astype(np.int64) + region
    out.append(Family(pairs, np.minimum(at[:-1], len(pairs)), np.maximum(at[1:] - 1, np.minimum(at[:-1], len(pairs)))))
    if len(data) >= 4:
        run = data[:-3].astype(np.uint32)
        for k in (1, 2, 3):
            run = (run << np.uint32(8)) | data[k:len(data) - 3 + k]
        run = (run * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        run = run.astype(np.int64) + 2 * region
    else:
        run = np.zeros(0, np.int64)
    first = np.minimum(bounds[:-1], len(run))
    out.append(Family(run, first, np.maximum(np.minimum(bounds[1:] - 3, len(run)), first)))
    return out


def margins(texts: pa.Array, weights: np.ndarray, bias: float, found: list[Family] | None = None) -> np.ndarray:
    """The linear model's margin of each text: mean weight per family, summed over the families (``found``, if known)."""
    out = np.full(len(texts), bias)
    for f in families(texts) if found is None else found:
        total = np.zeros(len(f.index) + 1)
        np.cumsum(weights[f.index], out=total[1:])
        out += SCALE * (total[f.last] - total[f.first]) / np.maximum(f.last - f.first, 1)
    return out


def summed_features(found: list[Family], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """A row for each group: the features (see ``sparse_features``) of its texts added up. Texts of group -1 count nowhere."""
    out = np.zeros(n_groups * WIDTH)
    for f in found:
        if not len(f.index):
            continue
        length = f.last - f.first
        # features between two texts belong to none; they get the share 0
        spans = np.column_stack([length, np.diff(np.r_[f.first, len(f.index)]) - length]).ravel()
        shares = np.column_stack([np.where(groups >= 0, SCALE / np.maximum(length, 1), 0), np.zeros(len(length))]).ravel()
        rows = np.repeat(np.maximum(groups, 0) * WIDTH, 2)
        start = f.first[0] if len(f.first) else len(f.index)
        out += np.bincount(f.index[start:] + np.repeat(rows, spans), np.repeat(shares, spans), len(out))
    return out.reshape(n_groups, WIDTH)


def sparse_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its feature numbers and their frequencies within their family."""
    found = families(texts)
    out = []
    for i in range(len(texts)):
        parts = [np.unique(f.index[f.first[i]:f.last[i]], return_counts=True) for f in found]
        out.append((np.concatenate([k for k, _ in parts]),
                    np.concatenate([SCALE * n / max(n.sum(), 1) for _, n in parts])))
    return out


def fit_in_one_task(features: DataFrame, fit: Callable[[SparseRows, dict[str, np.ndarray]], object]) -> object:
    """Runs ``fit`` in a task that holds a whole bounded sample, and brings only the fitted model to the driver.

    ``fit`` gets the ``index`` and ``value`` arrays as sparse rows, in order of ``doc_id``, and the other columns.
    """
    schema = features.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), to_arrow_schema(schema)).sort_by("doc_id").combine_chunks()
        index, value = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in (table["index"], table["value"]))
        bounds = index.offsets.to_numpy().astype(np.int64) if len(index) else np.zeros(1, np.int64)
        rows = SparseRows(index.flatten().to_numpy(), value.flatten().to_numpy(), bounds - bounds[0])
        rest = {c: table[c].to_numpy() for c in table.column_names if c not in ("index", "value")}
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows, rest))], pa.binary())], ["model"])

    fitted = features.repartition(1).mapInArrow(run, "model binary").first()
    if fitted is None:
        empty = {f.name: np.zeros(0) for f in schema if f.name not in ("index", "value")}
        return fit(SparseRows.stack([]), empty)
    return pickle.loads(fitted["model"])


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those of least key hash: the same rows however the table is partitioned."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)
