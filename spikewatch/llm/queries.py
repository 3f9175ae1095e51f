"""Ready-to-run queries over the tables in a corpus directory, and the summary helpers they use."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.llm import (
    chat,
    licenses,
    packing,
    piece_sampling,
    quality,
    sentence_dedup,
    simhash,
    top_k,
    toxicity,
)
from spikewatch.llm.batches import rebatch_by_size
from spikewatch.llm.corpus import (
    ID,
    TEXT,
    read_documents,
    text_or_empty,
    get_tokenizer_path,
)
from spikewatch.llm.expressions import let
from spikewatch.llm.shard_sets import ShardSet, stored_size
from spikewatch.llm.text_measures import MeasuredText, extract_words
from spikewatch.llm.tokenization import ID_BYTES
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.sources.inputs import read_table
from spikewatch.sources.scratch import materialize

# Tuned for continuous text, where splitting a document costs less than padding.
DOCUMENT_PACKING = packing.PackingConfig(
    max_tokens=1024, max_gap=8, pad_powers_of_two=False
)
END_OF_DOCUMENT_ID = 0
QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Maximum bytes of one conversation's text to aggregate into a single row.
MAX_COLLECTED_BYTES = 16 << 20

_DIGEST_COUNTS = ("n_turns", "loss_chars", "formatted_chars")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by inner product of vectors quantized to 1/256."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k.find_top_matches(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens."""
    return packing.pack_documents(
        docs,
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        DOCUMENT_PACKING,
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the location and token id checksum of each document segment from ``build_training_sequences``."""
    segments = build_training_sequences(read_documents(spark, corpus_dir)).select(
        "sequence_id", "ids", F.inline("segments")
    )
    byte_offset, n_bytes = (
        ID_BYTES * F.col(name).cast("int") for name in ("offset", "length")
    )
    return segments.select(
        F.col("example_id").alias(ID),
        "start",
        "length",
        F.crc32(F.substring("ids", byte_offset + 1, n_bytes)).alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated_docs = quality.judge_quality(
        read_documents(spark, corpus_dir).select(ID, TEXT), report=QUALITY_MEASURES
    )
    measured_text = MeasuredText(
        text_or_empty(),
        extract_words(text_or_empty()),
        {name: F.col(name) for name in QUALITY_MEASURES},
    )
    base_failed = F.greatest(
        *(rule.rejects(measured_text) for rule in quality.BASE_RULES)
    )
    return evaluated_docs.select(
        ID,
        *QUALITY_MEASURES,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and targets parsed from each conversation's windows.

    These verify that formatting neither dropped nor duplicated content. Spark cannot hash incrementally, so each
    conversation's windows are aggregated into one row. Conversations larger than MAX_COLLECTED_BYTES are
    streamed through Python instead.
    """
    is_single_window = F.col("is_whole")

    def concat_or_hash(texts: Column | str) -> Column:
        return let(
            F.array_join(texts, ""),
            lambda text: F.when(is_single_window, F.sha2(text, 256)).otherwise(text),
        )

    def finalize_digest(parts_col: str) -> Column:
        return F.when(is_single_window, F.col(parts_col)[0]).otherwise(
            F.sha2(F.array_join(parts_col, ""), 256)
        )

    turns = F.transform(
        "new_turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_windows = chat.parse_windows(windows).withColumn(
        "is_whole", (F.col("first_turn") == 0) & F.col("is_last")
    )
    parts = parsed_windows.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        "is_whole",
        "first_turn",
        concat_or_hash(turns).alias("turns"),
        concat_or_hash("targets").alias("loss"),
        F.size("new_turns").alias("n_turns"),
        F.length(F.array_join("targets", "")).alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        F.octet_length("text").alias("n_bytes"),
    )
    parts = materialize(parts)

    def aggregate_digests(df: DataFrame) -> DataFrame:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("first_turn", "turns", "loss"))
        ).alias("parts")
        counts = (F.sum(name).alias(name) for name in _DIGEST_COUNTS)
        totals = df.groupBy("conversation", "is_whole").agg(sorted_parts, *counts)
        turns_digest = finalize_digest("parts.turns").alias("turns_sha256")
        loss_digest = finalize_digest("parts.loss").alias("loss_sha256")
        return totals.select(
            "conversation.conv_id",
            "n_turns",
            turns_digest,
            "loss_chars",
            loss_digest,
            "formatted_chars",
        )

    sizes = (
        parts.where(~is_single_window)
        .groupBy("conversation")
        .agg(F.sum("n_bytes").alias("n_bytes"))
    )
    oversized_keys = sizes.where(F.col("n_bytes") > MAX_COLLECTED_BYTES).select(
        "conversation"
    )
    if not (n_oversized := oversized_keys.count()):
        return aggregate_digests(parts)
    oversized_keys = broadcast_if_small(materialize(oversized_keys), n_oversized)
    aggregated_digests = aggregate_digests(
        parts.join(oversized_keys, "conversation", "left_anti")
    )
    return aggregated_digests.union(
        _streamed_digests(
            parts.join(oversized_keys, "conversation", "left_semi"),
            aggregated_digests.schema,
        )
    )


def _streamed_digests(parts: DataFrame, schema: StructType) -> DataFrame:
    """Sort each conversation's windows in Spark, spilling to disk if needed, and hash them incrementally."""
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "turns", 1 << 20)
            for row in batch.to_pylist()
        )
        for conversation, conversation_rows in groupby(
            rows, itemgetter("conversation")
        ):
            counts, hashers = Counter(), {
                name: hashlib.sha256() for name in ("turns", "loss")
            }
            for row in conversation_rows:
                counts.update({name: row[name] for name in _DIGEST_COUNTS})
                for name, hasher in hashers.items():
                    hasher.update(row[name].encode())
            digests = {
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist(
                [{**conversation, **counts, **digests}], arrow_schema
            )

    sorted_parts = parts.repartition("conversation").sortWithinPartitions(
        "conversation", "first_turn"
    )
    return sorted_parts.mapInArrow(compute_digests, schema)


def shard_listing(shards: ShardSet) -> DataFrame:
    """Return each document's location in byte-balanced shards, with the size and checksum of its stored text.

    ``grown_shard`` is null because a document's assignment after adding a shard depends on all other documents.
    """
    return shards.read().select(
        ID,
        stored_size(F.col(TEXT)).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sampled_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and report whether it decodes losslessly."""
    model = piece_sampling.PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))
    encoded = piece_sampling.sample_pieces(
        read_documents(spark, corpus_dir).select(ID, TEXT), model, round_trip=True
    )
    n_pieces = (
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces")
    )
    return encoded.select(
        ID,
        "piece_ids",
        n_pieces,
        F.col("decoded").eqNullSafe(F.col(TEXT)).alias("lossless"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash (four-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, corpus_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license phrase and notice matches, with comma-separated labels."""
    matches = licenses.scan_licenses(read_documents(spark, corpus_dir))
    return matches.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate text spans, keeping the first occurrence, and report the spans and bytes removed per document."""
    deduplicated_docs = sentence_dedup.remove_repeated_spans(
        read_documents(spark, corpus_dir).select(ID, TEXT)
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_docs.select(
        ID,
        TEXT,
        F.size("removed").cast("long").alias("n_removed"),
        removed_bytes.alias("removed_bytes"),
    )


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out from training for evaluation."""
    return F.crc32(F.col(ID).cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus's labeled documents, excluding the holdout set."""
    train_labels = read_table(spark, corpus_dir, "labels").where(~is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, corpus_dir), train_labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's score and predicted label, using the model from ``train_toxicity_model``."""
    score = train_toxicity_model(spark, corpus_dir).score(text_or_empty())
    scored = read_documents(spark, corpus_dir).select(
        ID, is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
