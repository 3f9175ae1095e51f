"""Deduplicate repeated passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, spans are grouped by hash across the corpus, and every
occurrence after the first is removed. Duplicate detection shuffles only hashes and offsets; the texts are
shuffled once, for the join with the ranges to remove.

Raffel et al., "Exploring the limits of transfer learning with a unified text-to-text transformer", 2020.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spikewatch.errors import SettingsError
from spikewatch.llm.batches import rebatch_by_size, iter_utf8_bytes
from spikewatch.llm.corpus import (
    ID,
    ROW,
    ROW_KEY,
    TEXT,
    deduplicate_documents,
    row_key,
    text_or_empty,
)
from spikewatch.llm.expressions import let
from spikewatch.operators.skew import Salting
from spikewatch.sources.scratch import materialize

# A sentence ends after its closing punctuation and any trailing whitespace, or at the end of the line.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?]["')\]]*\s+|\n\s*|(?:。|！|？)\s*""".encode()
)

_CHUNK_BYTES = 2 << 20
# A 96-bit hash keeps collisions unlikely even with trillions of spans.
_SPAN_DTYPE = np.dtype(
    [("hash", "<i8"), ("hash_tail", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("hash_tail", "<i4"), ("unused", "<i4")])


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds: a span must reach both ``min_sentences`` and ``min_words``, or ``enough_words`` alone.

    ``min_words`` avoids removing stock phrases and short sentences that repeat by chance. ``enough_words``
    catches passages that consist of one long sentence.
    """

    min_sentences: int = 2
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if min(self.min_sentences, self.min_words, self.enough_words) < 1:
            raise SettingsError("a span needs at least a sentence and a word")

    def shortest_ends(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the shortest span starting at each sentence (out of range if there is none)."""
        word_offsets = np.append(0, np.cumsum(word_counts))
        min_ends, enough_ends = (
            word_offsets.searchsorted(word_offsets[:-1] + n)
            for n in (self.min_words, self.enough_words)
        )
        return np.minimum(
            enough_ends,
            np.maximum(min_ends, np.arange(len(word_counts)) + self.min_sentences),
        )


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), removed: str | None = "removed"
) -> DataFrame:
    """Remove the sentences of every span that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), text hash and offset, so duplicates within a single
    text are removed too. Spans are compared by their words, ignoring whitespace differences. If ``removed``
    is set, it names an output column with the ``start`` and ``end`` byte offsets of each removed range,
    which replaces any input column of that name.

    Texts are never truncated. A text that is removed entirely becomes an empty string, and null stays null.
    Rows with the same id and text are deduplicated. All other columns are unchanged, and empty input
    produces empty output.
    """
    cuts = (
        _find_duplicate_spans(docs, rule)
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    cuts = cuts.select(ROW_KEY, let(F.sort_array("spans"), _merge_spans).alias("cuts"))
    text = F.col(ROW)[TEXT]
    cleaned_text = let(
        text.cast("binary"), lambda data: _remove_byte_ranges(data, F.col("cuts"))
    )
    row = F.col(ROW).withField(
        TEXT, F.when(F.isnull("cuts"), text).otherwise(cleaned_text)
    )
    if removed:
        row = row.withField(removed, F.coalesce("cuts", F.array()))
    return (
        deduplicate_documents(docs)
        .join(cuts, ROW_KEY, "left")
        .select(F.inline(F.array(row)))
    )


def extract_text_spans(text: bytes, rule: SpanRule) -> np.ndarray:
    """Return the hashes and byte ranges of the shortest spans starting at and ending at each sentence.

    These spans cover every longer span, so they are sufficient to detect duplicates of any length.
    """
    first_word_offset = len(text) - len(text.lstrip())
    boundaries = np.unique(
        [
            0,
            *(
                match.end()
                for match in SENTENCE_END_PATTERN.finditer(text, first_word_offset)
            ),
            len(text),
        ]
    )
    sentences = [
        text[start:end].split() for start, end in pairwise(boundaries.tolist())
    ]
    n = len(sentences)
    word_counts = np.array(list(map(len, sentences)), np.intp)
    starts = np.append(np.arange(n), n - rule.shortest_ends(word_counts[::-1]))
    ends = np.append(rule.shortest_ends(word_counts), n - np.arange(n))
    starts, ends = np.divmod(
        np.unique((starts * (n + 1) + ends)[(starts >= 0) & (ends <= n)]), n + 1
    )

    normalized_sentences = [b" ".join(words) + b" " for words in sentences]
    normalized_text = b"".join(normalized_sentences)
    offsets = np.cumsum([0, *map(len, normalized_sentences)])
    passages = map(
        normalized_text.__getitem__,
        map(slice, offsets[starts].tolist(), offsets[ends].tolist()),
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, passages)), _DIGEST_DTYPE
    )
    spans = np.empty(len(digests), _SPAN_DTYPE)
    spans["hash"], spans["hash_tail"] = digests["hash"], digests["hash_tail"]
    spans["start"], spans["end"] = boundaries[starts], boundaries[ends]
    return spans


def _extract_corpus_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Extract all spans, setting ``is_later`` on those that duplicate an earlier span in the same batch."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, TEXT, _CHUNK_BYTES):
            distinct_docs = (
                pa.table(batch)
                .group_by([ID, "text_hash"], use_threads=False)
                .aggregate([(TEXT, "one")])
            )
            sorted_docs = distinct_docs.sort_by(
                [(ID, "ascending"), ("text_hash", "ascending")]
            )
            doc_spans = [
                extract_text_spans(text, rule)
                for text in iter_utf8_bytes(sorted_docs[f"{TEXT}_one"])
            ]
            doc_indices, spans = np.repeat(
                np.arange(len(doc_spans)), list(map(len, doc_spans))
            ), np.concatenate(doc_spans)
            key_columns = {
                name: sorted_docs[name].combine_chunks().take(doc_indices)
                for name in (ID, "text_hash")
            }
            span_columns = {name: spans[name].copy() for name in _SPAN_DTYPE.names}
            yield pa.record_batch(
                key_columns | span_columns | {"is_later": _flag_duplicate_spans(spans)}
            )

    texts = docs.select(
        ID, F.xxhash64(TEXT).alias("text_hash"), text_or_empty().alias(TEXT)
    )
    span_schema = StructType.fromDDL(
        "text_hash long, hash long, hash_tail int, start int, end int, is_later boolean"
    )
    return texts.mapInArrow(extract_spans, StructType([texts.schema[ID], *span_schema]))


def _flag_duplicate_spans(spans: np.ndarray) -> np.ndarray:
    order = np.lexsort((spans["hash_tail"], spans["hash"]))
    is_duplicate = np.zeros(len(spans), bool)
    is_duplicate[order[1:]] = (np.diff(spans["hash"][order]) == 0) & (
        np.diff(spans["hash_tail"][order]) == 0
    )
    return is_duplicate


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ROW_KEY, ``start`` and ``end`` of every span except the first occurrence of each hash.

    Only the first occurrence in each batch is shuffled by span hash. The rest are known duplicates and are
    distributed by position. Hashes that are still skewed are salted and ranked in two stages: within each
    salt bucket, then across the first rows of the buckets.
    """

    def flag_duplicates(spans: DataFrame, *salt_columns: str) -> DataFrame:
        window = Window.partitionBy("hash", "hash_tail", *salt_columns).orderBy(
            F.asc_nulls_last(ID), "text_hash", "start"
        )
        return spans.withColumn(
            "is_later", F.col("is_later") | (F.rank().over(window) > 1)
        )

    salting = Salting.of(
        docs, "hash", lambda sample: _extract_corpus_spans(sample, rule)
    )
    shuffle_key = F.when(
        F.col("is_later"), F.xxhash64(ID, "text_hash", "start")
    ).otherwise(F.col("hash"))
    spans = flag_duplicates(
        salting.scatter(
            _extract_corpus_spans(docs, rule).withColumn("hash", shuffle_key)
        ),
        *salting.columns,
    )
    if salting.is_needed:
        joined = spans.join(F.broadcast(salting.parts), "hash", "left")
        candidates = materialize(
            joined.filter(F.col("is_later") | F.isnotnull("n_parts"))
        )
        spans = candidates.filter("is_later").unionByName(
            flag_duplicates(candidates.filter("NOT is_later").distinct())
        )
    return spans.filter("is_later").select(
        row_key(spans, F.col("text_hash")), "start", "end"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted ranges that overlap or are adjacent. A merged range ends where no input range is still open."""
    starts = spans["start"]

    def merge_ranges(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        starts,
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge_ranges(starts, ends)
        ),
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
