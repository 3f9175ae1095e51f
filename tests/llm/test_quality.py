"""Test quality metrics against a pure-Python reference, plus rule ordering and short-circuiting in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from spikewatch.llm import queries
from spikewatch.llm.quality import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    apply_cascade,
    drop_low_quality,
    order_rules,
    profile_rules,
)
from tests.helpers import run_sql, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", " ", "\n"], k=n))
        for n in list(range(30)) * 5
    ]
    texts += [
        *(text for _, text in make_edge_case_rows()),
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 4000) * 2,
    ]
    metrics_df = apply_cascade(
        make_documents_df(spark, texts), [], queries.QUALITY_MEASURES
    )
    expected = [(i, *reference_quality_metrics(text)) for i, text in enumerate(texts)]
    assert (
        sorted(collect_sorted_rows(metrics_df, "doc_id", *queries.QUALITY_MEASURES))
        == expected
    )


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    clean = generate_text(0, 10)
    lines = [generate_text(i, 1) for i in range(10)]
    # Apart from the clean baseline, each text deliberately violates exactly one rule.
    texts = {
        None: clean,
        "too_few_words": generate_text(0, 7, 7),
        "repeated_phrases": f"{clean} {clean}",
        "word_length": clean.replace(" ", "abcdefgh "),
        "symbols": clean.replace(" ", "# "),
        "capitals": clean.upper(),
        "digits": " ".join(map(str, range(1000, 1100))),
        "repeated_lines": "\n".join([clean, *["again"] * 5]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}.." for line in lines),
    }
    for cascade in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        result = apply_cascade(make_documents_df(spark, texts.values()), cascade)
        assert collect_sorted_rows(result, "doc_id", "rejected_by") == list(
            enumerate(texts)
        )


def test_cascade_short_circuits_after_rejection(spark):
    failing_rule = Rule("failing", lambda doc: F.raise_error(doc.text).cast("boolean"))
    result = apply_cascade(
        make_documents_df(spark, ["short"]), [DEFAULT_RULES[0], failing_rule]
    )
    assert collect_sorted_rows(result, "rejected_by") == [("too_few_words",)]


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {
        "idle": (0.0, 0.5),
        "strict but slow": (0.9, 3.0),
        "idle and cheap": (0.0, 0.1),
        "cheap": (0.2, 0.1),
    }
    ordered = order_rules(
        [RuleProfile(Rule(name, F.lit), *stats) for name, stats in rule_stats.items()]
    )
    assert [rule.name for rule in ordered] == [
        "cheap",
        "strict but slow",
        "idle and cheap",
        "idle",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    def slow_predicate(doc):
        steps = F.sequence(doc["n_words"], doc["n_words"] + 2_000_000)
        return (
            F.aggregate(steps, F.lit(0).cast("long"), lambda acc, x: F.xxhash64(acc, x))
            == 0
        )

    docs = make_documents_df(
        spark,
        ["short", generate_text(0, 10), generate_text(1, 10), generate_text(2, 10)] * 5,
    )
    slow, fast = profile_rules(docs, [Rule("slow", slow_predicate), DEFAULT_RULES[0]])
    assert (slow.rejected_share, fast.rejected_share) == (
        0,
        0.25,
    ) and slow.seconds > fast.seconds


def test_edge_case_documents_are_filtered_on_text_only(spark):
    docs = make_edge_case_documents_df(spark).withColumn(
        "rejected_by", F.lit("own column")
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("length(text) > 200")
    )
    assert drop_low_quality(docs.limit(0)).isEmpty()


def test_quality_verdicts_query_matches_human_labels(spark, sample_tables):
    sql = "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    labeled_rows = collect_sorted_rows(run_sql(sample_tables, sql))
    actual = collect_sorted_rows(queries.quality_verdicts(spark, sample_tables))
    for (doc_id, text, quality), (actual_id, *metrics, base_failed, passed) in zip(
        labeled_rows, actual, strict=True
    ):
        assert (actual_id, *metrics) == (doc_id, *reference_quality_metrics(text))
        assert base_failed == (metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0])
        assert not passed if base_failed else quality in (None, passed)
