"""Counts that describe a text, as built-in column expressions. A null text counts as empty."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.llm.expressions import count_where, let

WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
REPEAT_WINDOW = 3


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class MeasuredText:
    """A text with its words. ``text[name]`` is one of the MEASURES, computed on use unless already ``known``."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else MEASURES[name](self).cast("long")
        )

    @property
    def lines(self) -> Column:
        """The lines that hold a word."""
        return F.filter(F.split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def n_characters(self, of_class: str) -> Column:
        return F.length(self.text) - F.length(
            F.regexp_replace(self.text, f"{of_class}+", "")
        )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash brings equal ones together, so a text of n words takes n log n steps."""

    def window(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + i) for i in range(REPEAT_WINDOW)))

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return (item["hash"] == F.get(ordered, place - 1)["hash"]) | (
                item["hash"] == F.get(ordered, place + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), starts_of_repeats), n_covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(F.transform(starts, window), count)
    ).otherwise(0)


MEASURES: dict[str, Callable[[MeasuredText], Column]] = {
    "n_words": lambda text: F.size(text.words),
    # Code points in words.
    "word_chars": lambda text: F.length(F.array_join(text.words, "")),
    "n_symbols": lambda text: text.n_characters("[#*$%&|<>]"),
    "n_capitals": lambda text: text.n_characters(r"\p{Lu}"),
    "n_digits": lambda text: text.n_characters("[0-9]"),
    "n_lines": lambda text: F.size(text.lines),
    # Lines equal to an earlier line.
    "n_dup_lines": lambda text: let(
        text.lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ),
    "n_bullet_lines": lambda text: count_where(
        text.lines, lambda line: F.substring(line, 1, 1).isin(*"-*•‣◦")
    ),
    "n_cut_off_lines": lambda text: count_where(
        text.lines, lambda line: line.endswith("...") | line.endswith("…")
    ),
    # Words within windows of REPEAT_WINDOW words that occur twice or more, the first time included.
    "n_repeat_words": lambda text: _count_repeated_words(text.words),
}
