"""Quality rules in a short-circuit cascade, with built-in expressions only.

A document is rejected by the first rule that it breaks, and later rules are not computed for it. The
expected work is least when rules run in falling order of rejections per cost, and both are measured on a
sample. The order decides only which rule is named, never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.corpus import ROW, TEXT, text_or_empty
from spikewatch.llm.expressions import let
from spikewatch.llm.text_measures import MeasuredText, extract_words

# Timings cannot tell rules apart that cost less than this.
_MIN_RULE_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[MeasuredText], Column]


# Too short, or mostly repetition.
BASE_RULES = (
    Rule("too_few_words", lambda text: text["n_words"] < 50),
    Rule("repeated_phrases", lambda text: 2 * text["n_repeat_words"] > text["n_words"]),
)
# Signs of markup, tables, menus and noise, after Rae et al., "Scaling language models", 2021.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        lambda text: ~F.try_divide(text["word_chars"], text["n_words"]).between(3, 10),
    ),
    Rule("symbols", lambda text: 10 * text["n_symbols"] > text["n_words"]),
    Rule("capitals", lambda text: 2 * text["n_capitals"] > text["word_chars"]),
    Rule("digits", lambda text: 2 * text["n_digits"] > text["word_chars"]),
    Rule("repeated_lines", lambda text: 2 * text["n_dup_lines"] > text["n_lines"]),
    Rule(
        "bullet_lines", lambda text: 10 * text["n_bullet_lines"] > 9 * text["n_lines"]
    ),
    Rule(
        "cut_off_lines", lambda text: 10 * text["n_cut_off_lines"] > 3 * text["n_lines"]
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did on a sample: the share that it rejected, and the time that it added to a pass."""

    rule: Rule
    rejected_share: float
    seconds: float


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000
) -> list[RuleProfile]:
    """Run each rule alone over a random sample of at most ``sample_rows`` texts, already split into words."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = (
        docs.select(text_or_empty().alias(TEXT))
        .sample(share, seed=0)
        .limit(sample_rows)
    )
    sample = texts.withColumn("words", extract_words(F.col(TEXT))).persist()

    def timed(rejects: Column) -> tuple[float, float]:
        started = time.perf_counter()
        rejected_share = sample.agg(
            F.try_divide(F.count_if(rejects), F.count("*"))
        ).first()[0]
        return rejected_share or 0.0, time.perf_counter() - started

    try:
        # The first pass fills the cache, and the second shows what a pass costs without any rule.
        overhead = min(timed(F.size("words") < 0)[1] for _ in range(2))
        runs = [
            timed(rule.rejects(MeasuredText(F.col(TEXT), F.col("words"))))
            for rule in rules
        ]
    finally:
        sample.unpersist()
    return [
        RuleProfile(rule, run[0], max(_MIN_RULE_SECONDS, run[1] - overhead))
        for rule, run in zip(rules, runs)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """By rejections per second, highest first; among equals, the cheaper rule first."""
    ranked = sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )
    return [profile.rule for profile in ranked]


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``, the first rule that a text breaks or else null, and the measures named in ``report``.

    Rows are judged one by one, on their whole text, without a shuffle; so repeated rows get the same
    verdict and only ``text`` matters. A null text counts as empty. A rule that gives null does not reject.
    Input columns with the names of the added ones are replaced.
    """
    text = text_or_empty()

    def verdict(words: Column, measures: Column) -> Column:
        known = {name: measures[name] for name in report}
        measured = MeasuredText(text, words, known)
        broken = [F.when(rule.rejects(measured), rule.name) for rule in cascade]
        first_broken = F.coalesce(*broken, F.lit(None).cast("string"))
        return F.struct(
            *(value.alias(name) for name, value in known.items()),
            first_broken.alias("rejected_by"),
        )

    def judged(words: Column) -> Column:
        reported = F.struct(
            *(MeasuredText(text, words)[name].alias(name) for name in report)
        )
        return let(reported, lambda measures: verdict(words, measures))

    # Coming from a generator, the verdict is not computed again for a filter on it.
    return docs.drop(*report, "rejected_by").select(
        "*", F.inline(F.transform(F.array(extract_words(text)), judged))
    )


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """``apply_cascade`` with the rules in the order that suits these documents. An empty table stays empty."""
    return apply_cascade(docs, order_rules(profile_rules(docs, rules)), report)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that break no rule, repeats and null ids included, with all their columns unchanged.

    Null and empty texts are too short, no text is too long, and an empty table stays empty.
    """
    judged = judge_quality(docs.select(TEXT, F.struct("*").alias(ROW)), rules)
    return judged.filter(F.isnull("rejected_by")).select(f"{ROW}.*")
