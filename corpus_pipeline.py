"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the corpus directory. All stages except
the last preserve the input columns. See the operator docstrings for how nulls, ties and duplicate
rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import quality, queries, sentence_dedup, simhash, toxicity
from spikewatch.llm.corpus import TEXT, read_documents
from spikewatch.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. Documents left empty are kept."""
    deduplicated = sentence_dedup.remove_repeated_spans(docs, removed=None)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids, loss mask, segments and ``doc_ids``."""
    return queries.build_training_sequences(docs).withColumn(
        "doc_ids", F.col("segments.example_id")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
