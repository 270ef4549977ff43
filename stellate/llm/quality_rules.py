"""Quality rules: counted rules on repeated and missing words, then a learned rule on word and character n-grams.

The learned rule is a logistic regression over hashed n-grams, fitted on a bounded sample of labelled texts and
calibrated on a held-back fifth of it. Every text is then scored in Arrow batches, in one pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stellate.llm.linear import SparseRows, fit_calibration, fit_logistic, sigmoid
from stellate.llm.ngrams import FEATURES, WIDTH, bounded_sample, fit_in_one_task, margins, sparse_features
from stellate.llm.words import SHINGLE_WORDS, hash_spans, mix, slices, text_bytes, windows, word_bounds

#: Labelled rows used for fitting and calibration.
LABELLED_ROWS = 2000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
SYMBOLS = b"#*$%&|<>"
BLANK = " \t\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    """Weights of the n-gram features and the calibration of their sum."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.calibration[0] * margins(texts, self.weights, self.bias) + self.calibration[1])


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fits on at most ``rows`` labelled documents (``labels``: doc_id, quality of 0 or 1).

    Rows without id or label are passed over; an id labelled more than once counts by its highest label.
    Without usable labels the model gives every text the same probability, 0.5 or the share of the one class seen.
    """
    sample = bounded_sample(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                            .agg(F.max("quality").alias("quality")), "doc_id", rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                found = sparse_features(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["quality"].cast(pa.int32()),
                     pa.array([k for k, _ in found], pa.list_(pa.int32())),
                     pa.array([v for _, v in found], pa.list_(pa.float32()))], ["doc_id", "quality", "index", "value"])

    def fit(x: SparseRows, rest: dict[str, np.ndarray]) -> QualityModel:
        good = rest["quality"] > 0
        held = mix(rest["doc_id"].astype(np.uint64)) % np.uint64(5) == 0
        weights, bias = fit_logistic(x.take(np.flatnonzero(~held)), good[~held], WIDTH)
        at_hand = x.take(np.flatnonzero(held)).dot(weights) + bias
        return QualityModel(weights.astype(np.float32), bias, fit_calibration(at_hand, good[held]))

    return fit_in_one_task(texts.mapInArrow(features, f"doc_id long, quality int, {FEATURES}"), fit)


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the ascending positions ``marks`` fall into each text."""
    return np.diff(np.searchsorted(marks, bounds))


def repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, its words inside five-word windows that occur at least twice in that text."""
    runs = windows(words, SHINGLE_WORDS)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(runs):
        text = np.searchsorted(at, np.arange(len(runs)), "right") - 1
        inside = np.flatnonzero(np.arange(len(runs)) + SHINGLE_WORDS <= at[text + 1])
        keys = runs[inside] ^ mix(text[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, inside[twice], 1)
        np.add.at(covered, inside[twice] + SHINGLE_WORDS, -1)
    return _per_text(np.flatnonzero(np.cumsum(covered[:-1]) > 0), at)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the fixed rules look at, for each text (NULL counts as empty)."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds)
    at = np.searchsorted(starts, bounds)
    symbol, char = np.zeros(256, bool), np.ones(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    char[0x80:0xC0] = False  # continuation bytes belong to the character before
    char[[9, 10, 11, 12, 13, 32]] = False
    return {
        "n_words": np.diff(at),
        "word_chars": _per_text(np.flatnonzero(char[data]), bounds),
        "n_symbols": _per_text(np.flatnonzero(symbol[data]), bounds),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeated_words(hash_spans(data, starts, ends), at),
    }


def apply_quality_rules(documents: DataFrame, model: QualityModel,
                        min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: the rule counts, ``base_failed``, the model's ``probability`` and ``kept``.

    NULL and empty texts have no words and fail. Repeated rows are judged each by itself; other columns are left out.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                n = count_rules(part["text"])
                failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])
                p = model.probability(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(n[c], pa.int64()) for c in COUNTS), pa.array(failed),
                     pa.array(~failed & (p >= min_probability)), pa.array(p)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "probability"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, probability double")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the rules to every document, with the model learned from the ``labels`` table."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return apply_quality_rules(documents, fit_quality_model(documents, labels))
