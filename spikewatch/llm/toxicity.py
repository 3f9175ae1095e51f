"""Score texts for toxicity with a factorization machine over hashed terms.

The model is trained on a bounded sample of labelled documents. Spark counts their terms and selects a bounded
vocabulary: the terms most associated with the label, plus the most frequent ones, which may matter only in
pairwise interactions. All other terms are hashed into a fixed number of buckets. Buckets have latent factors,
so any term can contribute to an interaction, but no linear weights, which would only overfit the sample. The
resulting model is 1-2 MB, and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.batches import iter_utf8_bytes
from spikewatch.llm.corpus import ID, text_or_empty
from spikewatch.llm.factorization import FactorizationMachine, TrainingConfig
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.sources import scratch

WORD_PATTERN = re.compile(r"\w+")
# Each word's prefix (its stem) is also a term, so the model generalizes to other forms of the word.
STEM_LETTERS = 5
# A repeated stem that occurs at least once per this many words adds a term, separating frequent from incidental use.
WORDS_PER_FREQUENT_STEM = 200
# G-test critical value: a term that is independent of the label exceeds it with probability of about 0.001.
MIN_ASSOCIATION = 10.8


def hash_terms(text: bytes) -> set[int]:
    """Return the CRC-32 hash of each word, stem and frequent stem in the case-folded text."""
    words = WORD_PATTERN.findall(text.decode(errors="replace").casefold())
    stem_counts = Counter(map(itemgetter(slice(STEM_LETTERS)), words))
    min_count = max(2, len(words) / WORDS_PER_FREQUENT_STEM)
    frequent_stems = [
        f"{stem}+" for stem, count in stem_counts.items() if count >= min_count
    ]
    return set(
        map(zlib.crc32, map(str.encode, {*words, *stem_counts, *frequent_stems}))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are the sorted term hashes in ``terms``, followed by hash buckets."""

    terms: tuple[int, ...]
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1, based only on the full text. Null text is treated as empty."""
        vocab = np.array(self.terms, np.int64)
        machine = self.machine
        n_buckets = len(machine.weights) - len(vocab)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = (
                np.flatnonzero(
                    _build_feature_mask(_hash_terms_to_array(text), vocab, n_buckets)
                )
                for text in iter_utf8_bytes(texts)
            )
            return pa.array(map(machine.probability, features), pa.float64())

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_predictive_terms: int = 2048,
    n_common_terms: int = 256,
    training: TrainingConfig = TrainingConfig(),
    n_buckets: int = 16_384,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents with a ``toxic`` label of 0 or 1, sampled by id hash.

    Other labels and null ids are ignored, an id with conflicting labels is treated as toxic, and duplicate
    rows count once. Null text is treated as empty, and other columns are ignored. With no labels, or only
    non-toxic ones, every text scores below 0.5.
    """
    if n_buckets < 1:
        raise SettingsError("the terms that are not chosen need at least one bucket")
    valid_labels = labels.select(ID, F.col("toxic").cast("int").alias("toxic")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = (
        valid_labels.groupBy(ID)
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(ID).distinct(), ID)
    )

    @F.arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            (np.sort(_hash_terms_to_array(text)) for text in iter_utf8_bytes(texts)),
            pa.list_(pa.int64()),
        )

    with scratch.cleanup_scope():
        sampled_labels = broadcast_if_small(
            doc_labels.orderBy(F.xxhash64(ID), ID).limit(max_rows), max_rows
        )
        texts = docs.select(ID, text_or_empty().alias("text")).join(sampled_labels, ID)
        sample = scratch.materialize(
            texts.select(ID, "toxic", extract_terms("text").alias("terms")).distinct()
        )
        vocab = _select_terms(sample, max_predictive_terms, n_common_terms)
        packed = sample.select(
            ID,
            "toxic",
            _pack_feature_bits(F.col("terms"), vocab, n_buckets).alias("bits"),
        )
        packed = packed.orderBy(F.xxhash64(ID), ID, "bits").limit(max_rows).toArrow()

    n_features = len(vocab) + n_buckets
    masks = (
        np.unpackbits(np.frombuffer(bits.as_py(), np.uint8)) for bits in packed["bits"]
    )
    features = [
        np.flatnonzero(mask).astype(np.min_scalar_type(n_features)) for mask in masks
    ]
    machine = FactorizationMachine.fit(
        features, packed["toxic"].to_numpy(), n_features, len(vocab), training
    )
    return ToxicityModel(tuple(vocab), machine)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose full text scores strictly below ``threshold``, with all columns unchanged.

    Each row is scored independently, regardless of its id, so duplicates are either all kept or all dropped.
    Null text is treated as empty, and empty input produces empty output.
    """
    return docs.filter(model.score(text_or_empty()) < threshold)


def _hash_terms_to_array(text: bytes) -> np.ndarray:
    return np.fromiter(hash_terms(text), np.int64)


def _build_feature_mask(
    term_hashes: np.ndarray, vocab: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Multi-hot encode ``term_hashes`` over ``vocab``, followed by hash buckets for out-of-vocabulary terms."""
    indices = np.searchsorted(vocab, term_hashes)
    in_vocab = np.append(vocab, -1)[indices] == term_hashes
    mask = np.zeros(len(vocab) + n_buckets, bool)
    mask[np.where(in_vocab, indices, len(vocab) + term_hashes % n_buckets)] = True
    return mask


def _pack_feature_bits(term_hashes: Column, vocab: list[int], n_buckets: int) -> Column:
    """Pack features into a fixed-size bitmap, so the data collected to the driver does not grow with text length."""
    vocab_array = np.array(vocab, np.int64)

    @F.arrow_udf("binary")
    def feature_bits(rows: pa.Array) -> pa.Array:
        masks = (
            _build_feature_mask(row.values.to_numpy(), vocab_array, n_buckets)
            for row in rows
        )
        return pa.array((np.packbits(mask).tobytes() for mask in masks), pa.binary())

    return feature_bits(term_hashes)


def _select_terms(sample: DataFrame, max_predictive: int, n_common: int) -> list[int]:
    n_rows, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not 0 < n_toxic < n_rows:
        return []
    by_term = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = scratch.materialize(
        by_term.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).filter(
            "n > 1"
        )
    )

    def log_likelihood(toxic: Column, n: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / n)).otherwise(0.0)
            for count in (toxic, n - toxic)
        )

    toxic, n = F.col("toxic"), F.col("n")
    split_log_likelihood = log_likelihood(toxic, n) + log_likelihood(
        n_toxic - toxic, n_rows - n
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_rows))
    )
    predictive = (
        counts.filter(g_statistic >= MIN_ASSOCIATION)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_predictive)
    )
    common = counts.orderBy(n.desc(), "term").limit(n_common)
    return sorted({row.term for df in (predictive, common) for row in df.collect()})
