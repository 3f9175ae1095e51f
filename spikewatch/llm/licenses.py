"""Detect license notices with an exact set-similarity join, using only built-in Spark expressions.

A text block matches a template if it contains a given fraction of the template's distinct words. When both
word sets are sorted by ascending document frequency, every matching pair shares a word in their prefixes, so
only prefix words are used as join keys. Length and positional filters prune candidates before verification.

Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.corpus import ID, ROW_KEY, row_key, text_or_empty
from spikewatch.llm.expressions import nested_literal, let
from spikewatch.llm.license_notices import PHRASES, TEMPLATES

# Words are delimited by non-alphanumeric ASCII characters. Java matches an explicit list faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Blocks consist of whole sentences. A single line break is not a boundary, so line-wrapped notices stay intact.
BLOCK_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"
# Limits the size of the collected word counts and the broadcast index.
MAX_TEMPLATE_WORDS = 20_000

_POSTINGS_SCHEMA = """array<struct<
    word string, span int, template int, label string, needed int, words_left int, wanted array<string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per document with the licenses detected anywhere in its text.

    ``n_base`` counts the occurrences of ``phrases``. ``first_word`` and ``last_word`` are the zero-based start
    positions of the first and last occurrence among the document's ``n_words``, or null if there are none.
    ``base_labels`` holds the matched phrases' labels, and ``labels`` adds those from ``match_blocks``; both are
    sorted arrays. ``score`` is the highest containment of a matching template, 1 if a phrase matched, and 0 if
    nothing matched.

    Null text is treated as empty. Tied templates all contribute their labels. Null ids and duplicate rows each
    produce their own row, other columns are ignored, and empty input returns no rows.
    """
    matches = match_blocks(docs, templates, threshold).groupBy(ROW_KEY)
    matches = matches.agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
    )
    phrase_matches = F.inline(
        F.transform(
            F.array(_words(_safe_lower(text_or_empty()))),
            lambda words: _find_phrase_matches(words, phrases),
        )
    )
    base_labels = F.sort_array(F.array_distinct("places.label"))
    return (
        docs.select(ID, row_key(docs), phrase_matches)
        .join(matches, ROW_KEY, "left")
        .select(
            ID,
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.start").alias("first_word"),
            F.array_max("places.start").alias("last_word"),
            base_labels.alias("base_labels"),
            F.coalesce(
                F.sort_array(F.array_union(base_labels, "matched")), base_labels
            ).alias("labels"),
            F.greatest("containment", (F.size("places") > 0).cast("double")).alias(
                "score"
            ),
        )
    )


def match_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each (block, template) pair where the block has at least ``threshold`` of the template's distinct words.

    Templates are (label, text) pairs. A block is a sliding window with as many sentences as the template, or the
    whole text if it is shorter; sentences without words are skipped. Each row has the document's ``doc_id`` and
    ROW_KEY, the zero-based indices of the ``block``'s first sentence and of the ``template``, the template's
    ``label``, and the ``containment``.
    """
    word_sets = [(label, set(_extract_words(text))) for label, text in templates]
    if not 0 < threshold <= 1:
        raise SettingsError("the threshold must be above 0 and at most 1")
    if not word_sets or not all(words for _, words in word_sets):
        raise SettingsError("there must be templates, each with a word")
    if sum(len(words) for _, words in word_sets) > MAX_TEMPLATE_WORDS:
        raise SettingsError(
            f"templates may have {MAX_TEMPLATE_WORDS} words in all; scan for them in several lots"
        )
    vocabulary = _sort_by_document_frequency(
        docs, sorted(set().union(*(words for _, words in word_sets)))
    )
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(words)) for _, words in word_sets
    ]
    spans = [_count_sentences(text) for _, text in templates]
    min_overlap_by_span = {
        span: min(
            n for n, template_span in zip(min_overlaps, spans) if template_span == span
        )
        for span in sorted(set(spans))
    }

    def tokenize_sentence(text: Column, position: Column) -> Column:
        """Extract only template words, since no others can contribute to the overlap."""
        words = F.filter(_words(text), lambda word: word.isin(vocabulary))
        return F.when(
            text.rlike(WORD_PATTERN),
            F.struct(position.alias("place"), words.alias("words")),
        )

    def build_blocks(sentences: Column) -> Column:
        return F.concat(
            *(
                _build_sentence_blocks(sentences, span, min_words, vocabulary)
                for span, min_words in min_overlap_by_span.items()
            )
        )

    sentences = F.array_compact(
        F.transform(
            F.split(_safe_lower(text_or_empty()), BLOCK_END_PATTERN), tokenize_sentence
        )
    )
    n_block_words = F.size("held")
    prefixes = (
        docs.select(row_key(docs), "text")
        .select(ROW_KEY, F.inline(let(sentences, build_blocks)))
        .select(
            "*",
            F.posexplode(F.slice("held", 1, n_block_words - F.col("fewest") + 1)).alias(
                "place", "word"
            ),
        )
    )
    prefix_index = _build_prefix_index(
        docs.sparkSession, word_sets, spans, min_overlaps, vocabulary
    )
    passes_length_filter = n_block_words >= F.col("needed")
    passes_positional_filter = F.least(
        n_block_words - F.col("place"), F.col("words_left")
    ) >= F.col("needed")
    overlap = F.array_intersect("wanted", "held")
    # A pair can join on several words, so deduplicate by keeping only the row for its first shared word.
    is_match = (F.size(overlap) >= F.col("needed")) & (
        F.get(overlap, 0) == F.col("word")
    )
    return (
        prefixes.join(F.broadcast(prefix_index), ["word", "span"])
        .filter(passes_length_filter & passes_positional_filter & is_match)
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
        .select(f"{ROW_KEY}.{ID}", ROW_KEY, "block", "template", "label", "containment")
    )


def _build_sentence_blocks(
    sentences: Column, span: int, min_words: int, vocabulary: Sequence[str]
) -> Column:
    """Return ``span``-sentence windows with at least ``min_words`` distinct words (``held``, in vocabulary order)."""

    def build_block(start: Column) -> Column:
        def to_block_struct(words: Column) -> Column:
            block_words = F.array_intersect(
                nested_literal(vocabulary, "array<string>"), words
            ).alias("held")
            size_cols = F.lit(span).alias("span"), F.lit(min_words).alias("fewest")
            return F.when(
                F.size(words) >= min_words,
                F.struct(
                    sentences[start]["place"].alias("block"), block_words, *size_cols
                ),
            )

        return let(
            F.flatten(F.slice(sentences, start + 1, span)["words"]), to_block_struct
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(sentences) - span, F.lit(0)))
    return F.filter(
        F.transform(starts, build_block),
        lambda block: F.size(block["held"]) >= min_words,
    )


def _sort_by_document_frequency(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by ascending document frequency across the corpus."""
    doc_words = F.array_intersect(
        _words(_safe_lower(text_or_empty())),
        nested_literal(vocabulary, "array<string>"),
    )
    doc_frequencies = dict(
        docs.select(F.explode(doc_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: doc_frequencies.get(word, 0))


def _build_prefix_index(
    spark: SparkSession,
    word_sets: Sequence[tuple[str, set[str]]],
    spans: Sequence[int],
    min_overlaps: Sequence[int],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Build an inverted index of each template's rarest words, enough that any matching block must contain one."""
    postings = []
    for template_index, ((label, words), span, min_overlap) in enumerate(
        zip(word_sets, spans, min_overlaps)
    ):
        template_words = [word for word in vocabulary if word in words]
        template_fields = {
            "span": span,
            "template": template_index,
            "label": label,
            "needed": min_overlap,
            "wanted": template_words,
        }
        for position, word in enumerate(
            template_words[: len(template_words) - min_overlap + 1]
        ):
            postings.append(
                {
                    "word": word,
                    "words_left": len(template_words) - position,
                    **template_fields,
                }
            )
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(postings, _POSTINGS_SCHEMA))
    )


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return a struct with the word count and the ``start`` and ``label`` of every phrase occurrence."""

    def find_occurrences(phrase: Sequence[str], label: str) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            is_match = reduce(
                and_, (F.get(words, start + i) == word for i, word in enumerate(phrase))
            )
            return F.when(
                is_match,
                F.struct(
                    start.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )

        return F.when(
            F.array_contains(words, phrase[0]),
            F.array_compact(F.transform(words, match_at)),
        )

    matches_by_phrase = F.array(
        *(
            find_occurrences(_extract_words(phrase), label)
            for phrase, label in phrases.items()
        )
    )
    matches = F.flatten(
        F.array_compact(
            matches_by_phrase.cast("array<array<struct<start long, label string>>>")
        )
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"), matches.alias("places")
    )


def _safe_lower(text: Column) -> Column:
    """Lowercase text without mapping the Kelvin sign to "k", so only ASCII input can produce an ASCII word."""
    return F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )


def _words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _count_sentences(text: str) -> int:
    return sum(
        bool(_extract_words(sentence))
        for sentence in re.split(BLOCK_END_PATTERN, text, flags=re.ASCII)
    )
