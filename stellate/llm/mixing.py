"""Mixing a corpus to target shares of its domains, where a document can belong to several.

A naive Bayes classifier learned from labelled documents gives each document a posterior over the domains. Projected
gradient steps then fit a rate per document, as near to one as the targets allow, so that the expected tokens of every
domain match its share. All of it is DataFrame work: the state between steps is one small vector, and a document's rate
is an expression over its posterior.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stellate.session import materialize

#: Shares of the corpus tokens wanted for each language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: Labelled documents that the classifier learns from.
LABELLED_ROWS = 5000
BUCKETS = 4096
#: A document's evidence counts as that of so many words, which keeps memberships soft.
EVIDENCE_WORDS = 30
STEPS, CLOSE_ENOUGH = 60, 0.0005
#: Where no step of at least this part brings the totals nearer to the targets, they are out of reach.
LEAST_PACE = 0.001
#: How much larger the corpus may become where no document may be left out and the targets can't be met otherwise.
GROWTH = (1.5, 2.0, 3.0, 5.0, 8.0)
BLANKS = " \t\n\x0b\f\r"


def word_buckets(text: Column) -> Column:
    """The hashed words of a text; none for NULL and empty texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    words = F.when(trimmed != "", F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(F.array().cast("array<string>"))
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _sum_at(table: Column, places: Column) -> Column:
    return F.aggregate(places, F.lit(0.0), lambda total, place: total + F.get(table, place))


@dataclass
class DomainModel:
    """For each domain the log of its share of labelled documents, and of each word bucket's share in it."""

    priors: dict[str, float]
    weights: dict[str, list[float]]

    def scores(self, buckets: Column) -> Column:
        """The log odds of each domain, in the order of ``priors``."""
        out = []
        for domain, prior in self.priors.items():
            table = F.split(F.lit(",".join(f"{w:.5f}" for w in self.weights[domain])), ",").cast("array<double>")
            out.append(F.lit(prior) + EVIDENCE_WORDS * _sum_at(table, buckets) / F.greatest(F.size(buckets), F.lit(1)))
        return F.array(*out)


def fit_domains(documents: DataFrame, labelled: DataFrame, rows: int = LABELLED_ROWS) -> DomainModel:
    """Learns from at most ``rows`` labelled documents (``labelled``: doc_id, domain), those of least id hash.

    Rows without id or domain are passed over; an id under several domains counts for the first of them by name.
    """
    sample = (labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").groupBy("doc_id")
              .agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    words = known.select("domain", F.explode_outer(word_buckets(F.col("text"))).alias("bucket"))
    counts = words.groupBy("domain", "bucket").agg(F.count("*").alias("n")).collect()
    documents_of = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    seen = {d: [1.0] * BUCKETS for d in sorted(documents_of)}
    for row in counts:
        if row["bucket"] is not None:
            seen[row["domain"]][row["bucket"]] += row["n"]
    total = sum(documents_of.values())
    words_of = {d: sum(own) for d, own in seen.items()}
    return DomainModel({d: math.log(documents_of[d] / total) for d in seen},
                       {d: [math.log(n / words_of[d]) for n in own] for d, own in seen.items()})


def fit_rates(members: DataFrame, domains: list[str], shares: Mapping[str, float], least_rate: float = 0.0) -> Column:
    """The rate of each row as an expression over ``membership`` (an array in the order of ``domains``).

    ``members`` also has ``tokens``. With ``least_rate`` 0 the corpus keeps its size. A higher one is the least rate of
    any document; the corpus then grows until no domain has to shrink below it. Domains without a share get none,
    shares of domains without tokens are left unmet.

    Each step follows the gradient of the squared misses and projects the rates onto the allowed ones. The gradients are
    summed before the projection (the lazy form), so a handful of numbers is all that passes from step to step. They are
    scaled by how much the domains' tokens move together, so that documents of almost equal memberships can be told apart
    too. A share that stays out of reach is logged with what was reached.
    """
    n = len(domains)
    part = [F.get("membership", F.lit(d)) for d in range(n)]

    def wanted_rate(pull: np.ndarray) -> Column:
        return reduce(lambda r, x: r + x[0] * F.lit(float(x[1])), zip(part, pull, strict=True), F.lit(1.0))

    def totals(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each domain, and how those of each pair move together where the rate is not held at its least."""
        weight = F.col("tokens") * F.greatest(F.lit(least_rate), wanted_rate(pull))
        free = F.when(wanted_rate(pull) >= least_rate, F.col("tokens")).otherwise(0)
        sums = [F.sum(weight * p) for p in part] + [F.sum(free * p * q) for p in part for q in part]
        row = np.array([float(v or 0) for v in members.agg(*sums).first()])
        return row[:n], row[n:].reshape(n, n)

    base, together = totals(np.zeros(n))
    given = sum(shares.get(d, 0.0) for d, b in zip(domains, base, strict=True) if b > 0)
    if not given:
        return F.lit(1.0)
    share = np.array([shares.get(d, 0.0) / given if b > 0 else 0.0 for d, b in zip(domains, base, strict=True)])
    size = max([base.sum(), *(least_rate * b / s for b, s in zip(base, share, strict=True) if s > 0)])

    def fit(size: float) -> tuple[bool, np.ndarray, np.ndarray]:
        """Whether the targets are met, the pull of each domain on the rates, and the domains' tokens then."""
        pull, now, moves, pace = np.zeros(n), base, together, 1.0
        missing = size * share - now
        for _ in range(STEPS):
            if np.abs(missing).max() <= CLOSE_ENOUGH * size or pace < LEAST_PACE:
                break
            step = pace * np.linalg.lstsq(moves, missing, rcond=1e-9)[0]
            reached, moved = totals(pull + step)
            left = size * share - reached
            if np.abs(left).sum() < np.abs(missing).sum():
                pull, now, moves, missing, pace = pull + step, reached, moved, left, min(1.0, 2 * pace)
            else:  # too far: some rates have met their least value on the way
                pace /= 4
        return np.abs(missing).max() <= 2 * CLOSE_ENOUGH * size, pull, now

    met, pull, now = fit(size)
    for growth in GROWTH if least_rate > 0 and not met else ():
        if (larger := fit(growth * size))[0]:
            met, pull, now = larger
            break
    if not met:
        for domain, wanted, tokens in zip(domains, share, now, strict=True):
            logging.getLogger(__name__).warning("%s reaches a share of %.4f of the tokens, wanted are %.4f", domain,
                                                tokens / max(now.sum(), 1), wanted)
    return F.greatest(F.lit(least_rate), wanted_rate(pull))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies that equals the rate on average; the same for the same key."""
    return F.floor(rate + F.shiftrightunsigned(F.xxhash64(key, F.lit("copies")), 11) / F.lit(float(1 << 53))).cast("int")


def memberships(documents: DataFrame, model: DomainModel, kept: Column) -> DataFrame:
    """For every row ``kept``, ``tokens`` (words) and ``membership``, the probability of each domain."""
    return (documents.select(kept.alias("kept"), word_buckets(F.col("text")).alias("buckets"))
            .select("kept", F.size("buckets").alias("tokens"), model.scores(F.col("buckets")).alias("scores"))
            .select("kept", "tokens", "scores", F.array_max("scores").alias("best"))
            .select("kept", "tokens", F.expr("transform(scores, s -> exp(s - best))").alias("odds"))
            .select("kept", "tokens", "odds", F.expr("aggregate(odds, 0D, (a, b) -> a + b)").alias("total"))
            .select("kept", "tokens", F.expr("transform(odds, o -> o / total)").alias("membership")))


def plan_mix(documents: DataFrame, labelled: DataFrame, shares: Mapping[str, float] = LANGUAGE_SHARES,
             least_rate: float = 0.0) -> DataFrame:
    """One row per document: ``doc_id``, ``tokens``, ``membership`` (domain to probability), ``rate``, ``n_copies``.

    Documents without words have the memberships of the labelled table as a whole. Repeated rows get equal rates.
    Without labelled documents every rate is 1.
    """
    model = fit_domains(documents, labelled)
    domains = list(model.priors)
    if not domains:
        return documents.select("doc_id", F.size(word_buckets(F.col("text"))).alias("tokens"),
                                F.create_map().cast("map<string,double>").alias("membership"),
                                F.lit(1.0).alias("rate"), F.lit(1).alias("n_copies"))
    members = materialize(memberships(documents, model, F.col("doc_id")), "memberships")
    rate = fit_rates(members, domains, shares, least_rate)
    names = F.array(*map(F.lit, domains))
    return members.select(F.col("kept").alias("doc_id"), "tokens", F.map_from_arrays(names, "membership").alias("membership"),
                          rate.alias("rate"), copies(rate, F.col("kept")).alias("n_copies"))


def mix_documents(documents: DataFrame, labelled: DataFrame, shares: Mapping[str, float] = LANGUAGE_SHARES,
                  least_rate: float = 0.0) -> DataFrame:
    """The documents with all their columns, each as often as its rate says."""
    model = fit_domains(documents, labelled)
    if not model.priors:
        return documents
    members = materialize(memberships(documents, model, F.lit(0)), "memberships")
    rate = fit_rates(members, list(model.priors), shares, least_rate)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    # The outer form: Spark would work out the rate anew, below the scan's filter, to test if a plain explode is empty.
    return (memberships(documents, model, row).select("kept", copies(rate, F.col("kept.doc_id")).alias("n"))
            .select(F.explode_outer(F.array_repeat("kept", F.col("n"))).alias("kept")).where("kept IS NOT NULL")
            .select("kept.*"))


def trusted_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that reviewers have labelled, as their domain."""
    return documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.col("lang").alias("domain"))


def plan_language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring the languages of all documents to their target shares."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return plan_mix(documents, trusted_languages(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
