"""A chat template for serializing conversation turns to text and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.expressions import let

_MARKER_PATTERN = re.compile(r"<[^<>\[\]&#;\\]+>|\[[^<>\[\]&#;\\]+]")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Inside roles and texts, these markers and the ``reserved`` strings (special tokens of other templates and
    tokenizers) are escaped by replacing the opening bracket with a character reference: ``</s>`` becomes
    ``&#60;/s>``. The ``&`` of any ``&#`` is escaped the same way, which makes escaping reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or not all(
            map(_MARKER_PATTERN.fullmatch, self.controls)
        ):
            raise SettingsError(
                "control strings must differ, and each must be a plain name within <> or []"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("&#"), F.lit(_to_char_reference("&") + "#"))
        for bracket in sorted({token[0] for token in self.controls}):
            suffix_pattern = "|".join(
                rf"\Q{token[1:]}\E" for token in self.controls if token[0] == bracket
            )
            text = F.regexp_replace(
                text, rf"\{bracket}(?={suffix_pattern})", _to_char_reference(bracket)
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in "<[&":
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def header(self, role: Column) -> Column:
        """Return the part of a formatted turn that precedes its text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[1]).alias("role"),
                self.unescape(fields[2]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E"), "")
        delimiter_pattern = rf"\Q{self.turn_start}\E|\Q{self.text_start}\E"
        return F.transform(
            turns, lambda turn: let(F.split(turn, delimiter_pattern), parse_turn)
        )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
