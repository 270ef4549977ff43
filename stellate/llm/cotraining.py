"""Document quality by co-training: a text classifier and a page-metadata classifier teach each other.

Both start from the same labelled documents but see different things: hashed n-grams of the text, or where the
document comes from and how it is laid out. In each round all other documents are scored, and each classifier labels those
it is sure of for the other, which learns from their mean features besides the labelled documents. So however many there
are, a round is one pass over the texts, and all that is gathered from it are the means of good and of bad documents. The
margins are then calibrated together on held-back labelled documents, and the combined model scores every document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from stellate.llm.linear import SparseRows, fit_calibration, fit_logistic, sigmoid
from stellate.llm.ngrams import (FEATURES, WIDTH, Family, bounded_sample, families, fit_in_one_task, margins, sparse_features,
                                 summed_features)
from stellate.llm.words import batch_words, mix, slices, text_bytes
from stellate.session import materialize

#: Labelled documents used for fitting and calibration.
LABELLED_ROWS = 1500
ROUNDS = 2
#: A classifier hands over only documents whose calibrated probability is at least this far from doubt.
CONFIDENT = 0.95
MIN_PROBABILITY = 0.5

SOURCE_SLOTS, LANG_SLOTS = 32, 16
CHARACTER_CLASSES = (b"\n", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:!?", b" ")
INPUTS = ("text", "source", "lang", "n_chars")
METADATA_WIDTH = SOURCE_SLOTS + LANG_SLOTS + 2 + len(CHARACTER_CLASSES)
#: Sums are added up in pieces of so many features, so that tasks can share the work.
PIECE = 4096


def _slots(column: pa.Array, slots: int) -> np.ndarray:
    """One column per slot, 1 where the value's hash falls; NULL has the first slot for itself."""
    encoded = pc.dictionary_encode(column.fill_null("").cast(pa.string()))
    encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    names = encoded.dictionary.to_pylist()
    of = np.array([0 if not n else 1 + _name_code(n) % (slots - 1) for n in names] or [0])
    return np.eye(slots)[of[encoded.indices.to_numpy(zero_copy_only=False)]]


def _name_code(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language, stated length and layout.

    Layout is the shares of line breaks, capitals, digits, symbols, punctuation and blanks, and of stuttered words.
    """
    data, bounds = text_bytes(batch["text"])
    length = np.diff(bounds)
    shares = []
    for members in CHARACTER_CLASSES:
        table = np.zeros(256, bool)
        table[np.frombuffer(members, np.uint8)] = True
        shares.append(10 * np.diff(np.searchsorted(np.flatnonzero(table[data]), bounds)) / np.maximum(length, 1))
    words, at = batch_words(batch["text"])
    stutter = np.flatnonzero(words[1:] == words[:-1]) + 1
    shares.append(10 * np.diff(np.searchsorted(stutter, at)) / np.maximum(np.diff(at), 1))
    stated = np.maximum(batch["n_chars"].cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0)
    return np.column_stack([_slots(batch["source"], SOURCE_SLOTS), _slots(batch["lang"], LANG_SLOTS),
                            np.log1p(stated) / 10, *shares])


@dataclass
class TwoViewModel:
    """The n-gram weights, the metadata weights, and the calibration of both margins together and of each alone."""

    weights: np.ndarray
    bias: float
    metadata: np.ndarray
    calibration: np.ndarray
    alone: tuple[np.ndarray, np.ndarray]

    def margins(self, batch: pa.RecordBatch, found: list[Family] | None = None, metadata: np.ndarray | None = None) -> np.ndarray:
        """Both margins of each document, from its features if these are known."""
        x = metadata_features(batch) if metadata is None else metadata
        return np.column_stack([margins(batch["text"], self.weights, self.bias, found),
                                x @ self.metadata[:-1] + self.metadata[-1]])

    def probability(self, both: np.ndarray) -> np.ndarray:
        return sigmoid(both @ self.calibration[:-1] + self.calibration[-1])


def _views(documents: DataFrame) -> DataFrame:
    """Both views of each document of a bounded sample, with its ``quality`` label."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                found = sparse_features(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["quality"].cast(pa.int32()),
                     pa.array(list(metadata_features(part)), pa.list_(pa.float64())),
                     pa.array([k for k, _ in found], pa.list_(pa.int32())),
                     pa.array([v for _, v in found], pa.list_(pa.float32()))],
                    ["doc_id", "quality", "metadata", "index", "value"])

    return documents.select("doc_id", "quality", *INPUTS).mapInArrow(
        features, f"doc_id long, quality int, metadata array<double>, {FEATURES}")


@dataclass
class Lessons:
    """What one classifier learns from the other: mean features of the documents it is told are bad, or good."""

    means: np.ndarray
    labels: np.ndarray


def pseudo_label(documents: DataFrame, model: TwoViewModel, confident: float = CONFIDENT) -> tuple[Lessons, Lessons]:
    """Lets each view label all documents that it is sure of; returns the lessons for the text and the metadata view."""
    width = WIDTH + METADATA_WIDTH

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, width)), np.zeros((2, 2))
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                found, metadata = families(part["text"]), metadata_features(part)
                both = model.margins(part, found, metadata)
                by_text, by_metadata = (sigmoid(slope * both[:, view] + shift) for view, (slope, shift) in enumerate(model.alone))
                for_text, for_metadata = (np.where(p >= confident, 1, np.where(p <= 1 - confident, 0, -1)) for p in (by_metadata, by_text))
                sums[:, :WIDTH] += summed_features(found, for_text, 2)
                for good in (0, 1):
                    counts[good] += (for_text == good).sum(), (for_metadata == good).sum()
                    sums[good, WIDTH:] += (for_metadata == good) @ metadata
        pieces = [(good, start, row[start:start + PIECE]) for good, row in enumerate(sums) for start in range(0, width, PIECE)]
        pieces += [(good, width, row) for good, row in enumerate(counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pieces], pa.int32()), pa.array([p[1] for p in pieces], pa.int32()),
             pa.array([p[2] for p in pieces], pa.list_(pa.float64()))], ["good", "start", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for good, start, values in zip(*(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "start", "sums"))):
                total[good, start] = total.get((good, start), 0) + values
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in total], pa.int32()), pa.array([k[1] for k in total], pa.int32()),
             pa.array(list(total.values()), pa.list_(pa.float64()))], ["good", "start", "sums"])

    schema = "good int, start int, sums array<double>"
    found = documents.select(*INPUTS).mapInArrow(label, schema).repartition("good", "start").mapInArrow(add, schema).collect()
    sums = np.zeros((2, width + 2))
    for row in found:
        sums[row["good"], row["start"]:row["start"] + len(row["sums"])] = row["sums"]
    out = []
    for view, (first, last) in enumerate(((0, WIDTH), (WIDTH, width))):
        taught = np.flatnonzero(sums[:, width + view] > 0)
        out.append(Lessons(sums[taught, first:last] / sums[taught, width + view, None], taught))
    return out[0], out[1]


def fit_views(x: SparseRows, metadata: np.ndarray, labels: np.ndarray, held: np.ndarray,
              lessons: tuple[Lessons, Lessons] | None = None) -> TwoViewModel:
    """Fits both views to labelled rows (1 or 0) and what they have taught each other; rows in ``held`` calibrate only."""
    known = np.flatnonzero(~held)
    means = None if lessons is None else (lessons[0].means, lessons[0].labels)
    weights, bias = fit_logistic(x.take(known), labels[known], WIDTH, means=means)
    rows, wanted = metadata[known], labels[known]
    if lessons is not None and len(lessons[1].labels):
        times = -(-max(len(known), 1) // len(lessons[1].labels))
        rows = np.concatenate([rows, np.repeat(lessons[1].means, times, axis=0)])
        wanted = np.concatenate([wanted, np.repeat(lessons[1].labels, times)])
    by_metadata = fit_calibration(rows, wanted)
    both = np.column_stack([x.dot(weights) + bias, metadata @ by_metadata[:-1] + by_metadata[-1]])
    alone = fit_calibration(both[held, 0], labels[held]), fit_calibration(both[held, 1], labels[held])
    return TwoViewModel(weights.astype(np.float32), bias, by_metadata, fit_calibration(both[held], labels[held]), alone)


def fit_two_view_model(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
                       rounds: int = ROUNDS) -> TwoViewModel:
    """Fits on at most ``labelled_rows`` labelled documents and, in each of the rounds, on all other documents.

    Rows without id or label are not taken as labelled; an id labelled more than once counts by its highest label.
    Without usable labels every document gets the probability 0.5.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg(F.max("quality").cast("int").alias("quality")))
    sample = materialize(bounded_sample(known, "doc_id", labelled_rows), "labelled")
    views = materialize(_views(documents.select("doc_id", *INPUTS).join(F.broadcast(sample), "doc_id")), "views")
    others = documents.select("doc_id", *INPUTS).join(F.broadcast(sample), "doc_id", "left_anti")

    def fit_with(lessons: tuple[Lessons, Lessons] | None) -> TwoViewModel:
        def fit(x: SparseRows, rest: dict[str, np.ndarray]) -> TwoViewModel:
            quality = np.minimum(rest["quality"].astype(np.int64), 1)
            held = mix(rest["doc_id"].astype(np.uint64)) % np.uint64(4) == 0
            return fit_views(x, np.array([*rest["metadata"]]).reshape(len(quality), METADATA_WIDTH), quality, held, lessons)

        return fit_in_one_task(views, fit)

    model = fit_with(None)
    for _ in range(rounds):
        model = fit_with(pseudo_label(others, model))
    return model


def score_documents(documents: DataFrame, model: TwoViewModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: each view's margin, the combined ``quality`` probability, and ``kept``.

    NULL texts count as empty and NULL metadata as a value of its own, so every row gets a score; repeated rows get
    the same one. Columns other than ``doc_id`` and those the model reads are left out.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                both = model.margins(part)
                p = model.probability(both)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(p),
                     pa.array(p >= min_probability)],
                    ["doc_id", "text_margin", "metadata_margin", "quality", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", *INPUTS).mapInArrow(
        score, f"doc_id {kind}, text_margin double, metadata_margin double, quality double, kept boolean")


def keep_good_documents(documents: DataFrame, model: TwoViewModel,
                        min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that the model keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"]):
                part = batch.slice(i, j - i)
                yield part.filter(pa.array(model.probability(model.margins(part)) >= min_probability))

    return documents.mapInArrow(keep, documents.schema)


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document with a model learned from the ``labels`` table."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_documents(documents, fit_two_view_model(documents, labels))
