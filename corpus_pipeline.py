"""From raw documents to training shards: judge, de-duplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is written and read back before the next one
starts, so a lost executor never costs more than a stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.llm import cotraining, decontamination, mixing, sharding, similar_texts
from stellate.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the co-trained quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return cotraining.keep_good_documents(docs, cotraining.fit_two_view_model(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return similar_texts.keep_one_of_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of scarce languages until the target shares are met; none is lost."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixing.mix_documents(docs, mixing.trusted_languages(docs, labels), least_rate=1.0)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard and the place in it to every document."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("similar documents", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
