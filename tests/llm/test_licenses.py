"""Test the filtered join against a brute-force comparison of blocks and templates. All notices are synthetic."""

import random
import re

import pytest

from spikewatch.llm import queries
from spikewatch.llm.license_notices import PHRASES, TEMPLATES
from spikewatch.llm.licenses import match_blocks, scan_licenses
from tests.helpers import run_sql, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_phrase_matches(text):
    words = reference_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(25)]
    templates = [set(rng.sample(words[:20], rng.randint(2, 10))) for _ in range(12)]
    blocks = [
        [rng.choices(words, range(25, 0, -1), k=rng.randint(1, 30)) for _ in range(5)]
        for _ in range(60)
    ]
    docs = make_documents_df(
        spark, (". ".join(map(" ".join, doc_blocks)) for doc_blocks in blocks)
    )
    expected = [
        (doc_id, block_idx, template_idx, len(template & set(block)) / len(template))
        for doc_id, doc_blocks in enumerate(blocks)
        for block_idx, block in enumerate(doc_blocks)
        for template_idx, template in enumerate(templates)
        if 100 * len(template & set(block)) >= percent * len(template)
    ]
    matches = match_blocks(
        docs, [("label", " ".join(template)) for template in templates], percent / 100
    )
    assert (
        sorted(
            collect_sorted_rows(matches, "doc_id", "block", "template", "containment")
        )
        == expected
        != []
    )


def test_detects_wrapped_and_reworded_notices_but_not_scattered_words(spark):
    reworded = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(", ", ",\n * ")
    )
    scattered = "Under the tree. Mit. License."
    texts = [
        f"{generate_text(0, 3)} {reworded}. {generate_text(1, 3)}",
        "Released under the MIT License.",
        scattered,
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, texts)), "doc_id", "labels", "score"
    )
    assert actual == [(0, ["bsd"], 18 / 19), (1, ["mit"], 1.0), (2, [], 0.0)]


def test_multi_sentence_template_matches_adjacent_sentences(spark):
    terms = [generate_text(f"term {i}", 1) for i in range(4)]
    templates = [("long", " ".join(terms) + "\n"), ("short", "Under the MIT License")]
    texts = [
        f"{generate_text(0, 3)} {' '.join(terms)} {generate_text(1, 3)}",
        " \n\n * \n\n".join(terms),
    ]
    texts += [
        " ".join(terms).replace(".", ";"),
        f" {generate_text(2, 2)} ".join(terms),
        terms[0],
        None,
    ]
    texts += [
        "Under the tree. Mit. License.",
        f"{generate_text(3, 1)} Under the MIT License.",
    ]
    actual = collect_sorted_rows(
        match_blocks(make_documents_df(spark, texts), templates),
        "doc_id",
        "block",
        "label",
        "containment",
    )
    assert actual == [
        (0, 3, "long", 1.0),
        (1, 0, "long", 1.0),
        (2, 0, "long", 1.0),
        (7, 1, "short", 1.0),
    ]


def test_phrase_matches_require_consecutive_words(spark):
    texts = [
        "CC-BY cc\nby cc cc_by",
        "All rights. Reserved!",
        "écc by, cc byé, cc by",
        "x GENERAL public",
        "by cc",
    ]
    texts += [
        "all rİghts reserved",
        "cc by-sa under the General Public License; all rights reserved",
    ]
    actual = collect_sorted_rows(scan_licenses(make_documents_df(spark, texts)))
    assert [row[1:6] for row in actual] == list(map(reference_phrase_matches, texts))
    assert all(
        set(base_labels) <= set(labels) and score == bool(labels)
        for *_, base_labels, labels, score in actual
    )


def test_returns_one_row_per_edge_case_document(spark):
    expected = [
        (doc_id, *reference_phrase_matches(text), [], 0.0)
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(
        collect_sorted_rows(scan_licenses(make_edge_case_documents_df(spark))), key=repr
    ) == sorted(expected, key=repr)
    assert scan_licenses(make_edge_case_documents_df(spark).limit(0)).isEmpty()


def test_license_labels_query_extends_base_labels(spark, sample_tables):
    texts = dict(
        collect_sorted_rows(
            run_sql(sample_tables, "SELECT doc_id, text FROM documents")
        )
    )
    for doc_id, *base_stats, base_labels, labels, _ in collect_sorted_rows(
        queries.license_labels(spark, sample_tables)
    ):
        *expected_stats, expected_labels = reference_phrase_matches(
            text := texts.pop(doc_id)
        )
        assert (base_stats, base_labels) == (expected_stats, ",".join(expected_labels))
        assert ("mit" in labels.split(","), "apache" in labels) == (
            "MIT License" in text,
            "Apache License" in text,
        )
    assert not texts
