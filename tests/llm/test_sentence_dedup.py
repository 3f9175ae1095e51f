"""Tests for repeated-span removal against a brute-force reference that checks every sentence span."""

import random
from itertools import combinations

import pytest

from spikewatch.llm import queries
from spikewatch.llm.sentence_dedup import SpanRule, remove_repeated_spans
from spikewatch.sources.scratch import materialize
from tests.helpers import make_df, run_sql, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)


def deduplicate_texts(spark, texts, rule=SpanRule()):
    return [
        text
        for _, text in sorted(
            collect_sorted_rows(
                remove_repeated_spans(make_documents_df(spark, texts), rule),
                "doc_id",
                "text",
            )
        )
    ]


def reference_deduplicate(corpus, rule):
    seen = set()
    for sentences in corpus:
        removed = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            words = tuple("".join(sentences[start:end]).split())
            if (
                len(words) >= rule.enough_words
                or end - start >= rule.min_sentences
                and len(words) >= rule.min_words
            ):
                removed.update(range(start, end) if words in seen else ())
                seen.add(words)
        yield "".join(
            sentence for index, sentence in enumerate(sentences) if index not in removed
        )


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 1, 99), SpanRule(2, 8, 12), SpanRule(4, 10, 16)]
)
def test_minimal_spans_detect_duplicates_of_any_length(spark, rule):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(i, 1, n_words) for i, n_words in enumerate([1, 1, 2, 3, 5, 8, 13])
    ]
    corpus = [
        [
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(n % 12)
        ]
        for n in range(70)
    ]
    assert deduplicate_texts(spark, map("".join, corpus), rule) == list(
        reference_deduplicate(corpus, rule)
    )


def test_keeps_first_occurrence_and_short_common_phrases(spark):
    passage = generate_text("shared", 5)
    greeting = "Hello there. Thanks for reading."
    long_sentence = generate_text("run on", 1, 55)
    unique_texts = [generate_text(i, 3) for i in range(4)]
    texts = [
        f"{greeting} {unique_texts[0]} {passage} {long_sentence}",
        f"{greeting} {unique_texts[1]} {passage}\n{unique_texts[2]} {long_sentence} {unique_texts[3]}",
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        f"{greeting} {unique_texts[1]} {unique_texts[2]} {unique_texts[3]}",
    ]


def test_splits_sentences_at_quotes_newlines_and_full_width_periods(spark):
    texts = ['"Go!" Title\n終わり。First', '  Other? "Go!"  Title\n\n終わり。Second']
    assert deduplicate_texts(spark, texts, SpanRule(3, 1, 99)) == [
        texts[0],
        "  Other? Second",
    ]


@pytest.mark.usefixtures("tiny_parts")
def test_deduplicates_skewed_passage_across_partitions(spark):
    passage = generate_text("common", 3)
    unique_texts = [generate_text(i, 2) for i in range(400)]
    texts = [
        text if i < 5 else f"{passage} {text}" for i, text in enumerate(unique_texts)
    ]
    assert deduplicate_texts(spark, texts) == [
        *unique_texts[:5],
        texts[5],
        *unique_texts[6:],
    ]


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_first_occurrence_is_independent_of_partitioning(spark, n_partitions):
    passage = generate_text("shared", 3)
    rows = [
        (None, f"{passage} No id."),
        ("b", passage),
        ("é", passage),
        ("B", passage),
        ("B", passage),
    ]
    docs = make_df(spark, rows, "doc_id string, text string").repartition(n_partitions)
    expected = {(None, "No id."), ("b", ""), ("é", ""), ("B", passage)}
    assert collect_sorted_rows(remove_repeated_spans(docs, removed=None)) == sorted(
        expected, key=repr
    )


def test_texts_are_shuffled_once(spark, capsys):
    remove_repeated_spans(materialize(make_edge_case_documents_df(spark))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == len(
        ["spans", "cuts", "texts"]
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    result = remove_repeated_spans(docs)
    assert result.columns == [*docs.columns, "removed"]
    expected = [
        (
            (61, "", [{"start": 0, "end": len(text.encode())}])
            if doc_id == 61
            else (doc_id, text, [])
        )
        for doc_id, text in set(make_edge_case_rows())
    ]
    assert sorted(
        collect_sorted_rows(result, "doc_id", "text", "removed"), key=repr
    ) == sorted(expected, key=repr)
    assert remove_repeated_spans(docs.limit(0)).isEmpty()


def test_query_empties_later_duplicates_and_reports_removed_bytes(spark, sample_tables):
    sql = "SELECT doc_id, text, doc_id > min(doc_id) OVER (PARTITION BY text) FROM documents"
    results = collect_sorted_rows(queries.texts_without_repeats(spark, sample_tables))
    for (_, text, is_duplicate), (_, remaining_text, _, removed_bytes) in zip(
        collect_sorted_rows(run_sql(sample_tables, sql)), results, strict=True
    ):
        assert len(remaining_text.encode()) + removed_bytes == len(text.encode())
        assert remaining_text == "" or not (is_duplicate and len(text.split()) >= 30)
