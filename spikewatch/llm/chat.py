"""Format conversations as training windows within a token budget, using only built-in expressions.

Prefix sums of per-turn token counts give the cost of any span of turns. A window holds the initial system
turn, some history from the previous window, and as many new turns as its budget allows. Repeated turns
are masked out of the loss, so every assistant text is a target exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.chat_template import ChatTemplate
from spikewatch.llm.expressions import count_where, let
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.sources.scratch import materialize

_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on the history it repeats.

    A new window also starts after every ``run_turns`` turns. These runs are formatted independently, so a
    conversation of any length can be distributed across tasks.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    run_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.run_turns
        ):
            raise SettingsError(
                "a window needs a positive size, and its history must be shorter than a run"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count. A token is up to four letters, three digits or one other non-space symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build training windows from turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``; ``first_turn``, the 0-based index of its first new turn; ``n_repeated``, the
    number of turns before that one in its ``text``; ``loss_spans``, the 0-based ``start`` and ``length`` in code
    points of each new assistant text; ``n_tokens``; and ``is_last``. Turns are never truncated: one that does
    not fit even with only the system turn gets its own window, flagged ``over_budget``.

    Null roles and texts are treated as empty, and null ids form one conversation. Turns are ordered by ``turn``,
    nulls last, then by role and text; duplicate rows are separate turns. Other columns are ignored, and empty
    input produces no windows.
    """
    normalized = turns.select(
        # Wrap the id in a struct to make joins null-safe.
        F.struct("conv_id").alias("conversation"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    runs = _with_prefix_sums(_assign_runs(normalized, budget), template, count_tokens)
    run = _Run(F.col("turns"), F.col("n_borrowed"), budget)
    spans = runs.select("*", F.inline(run.spans()))

    history = F.col("history")
    first = F.col("first")
    last = F.col("last")
    n_pinned = run.n_pinned(history)
    window_turns = F.concat(F.slice(run.turns, 1, n_pinned), run.between(history, last))
    char_offset = (
        n_pinned * run.turns[0]["n_chars"] - run.turns[history]["chars_before"]
    )
    targets = F.filter(run.between(first, last), lambda turn: turn["is_target"])

    def to_loss_span(turn: Column) -> Column:
        start = char_offset + turn["chars_before"] + turn["header_chars"]
        return F.struct(
            start.cast("int").alias("start"), turn["text_chars"].alias("length")
        )

    return spans.select(
        "conversation.conv_id",
        (F.col("run") * budget.run_turns + first - run.n_borrowed).alias("first_turn"),
        (n_pinned + first - history).alias("n_repeated"),
        F.array_join(window_turns["formatted"], "").alias("text"),
        F.transform(targets, to_loss_span).alias("loss_spans"),
        run.cost(history, last).alias("n_tokens"),
        (run.cost(history, last) > budget.max_tokens).alias("over_budget"),
        (F.col("is_last_run") & (last == F.size(run.turns) - 1)).alias("is_last"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's text, adding its ``new_turns`` and the ``targets`` in its loss spans, both unescaped."""
    text = F.col("text")

    def extract_target(span: Column) -> Column:
        return template.unescape(F.substring(text, span["start"] + 1, span["length"]))

    new_turns = F.filter(
        template.parse(text), lambda _, index: index >= F.col("n_repeated")
    )
    return windows.withColumns(
        {"new_turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )


@dataclass(frozen=True)
class _Run:
    """The ordered turns of a run. The first ``n_borrowed`` are context replicated from earlier runs."""

    turns: Column
    n_borrowed: Column
    budget: WindowBudget

    def between(self, first: Column, last: Column) -> Column:
        return F.slice(self.turns, first + 1, last - first + 1)

    def n_pinned(self, start: Column) -> Column:
        """Return 1 if the system turn must be prepended to a window that begins at ``start``, otherwise 0."""
        return (self.turns[0]["is_pinned"] & (start > 0)).cast("int")

    def cost(self, start: Column, last: Column) -> Column:
        tokens = (
            self.turns[last]["tokens_before"]
            + self.turns[last]["n_tokens"]
            - self.turns[start]["tokens_before"]
        )
        return tokens + self.n_pinned(start) * self.turns[0]["n_tokens"]

    def spans(self) -> Column:
        """Return the indices of each window's oldest ``history`` turn and its ``first`` and ``last`` new turns."""

        def open_window(first: Column) -> Column:
            def fits_budget(start: Column) -> Column:
                overlap = (
                    self.turns[first]["tokens_before"]
                    - self.turns[start]["tokens_before"]
                )
                return (overlap <= self.budget.history_tokens) & (
                    self.cost(start, first) <= self.budget.max_tokens
                )

            starts = F.sequence(
                F.greatest(first - self.budget.history_turns, self.n_pinned(first)),
                first,
            )
            history = F.coalesce(F.array_min(F.filter(starts, fits_budget)), first)
            return F.array(F.struct(history.alias("history"), first.alias("first")))

        def add_turn(windows: Column, index: Column) -> Column:
            fits = (
                self.cost(F.element_at(windows, -1)["history"], index)
                <= self.budget.max_tokens
            )
            return F.when(fits | (index == self.n_borrowed), windows).otherwise(
                F.concat(windows, open_window(index))
            )

        def close_windows(windows: Column) -> Column:
            def with_last(window: Column, index: Column) -> Column:
                return window.withField(
                    "last",
                    F.coalesce(F.get(windows, index + 1)["first"], F.size(self.turns))
                    - 1,
                )

            return F.transform(windows, with_last)

        new_turn_indices = F.sequence(self.n_borrowed, F.size(self.turns) - 1)
        return let(
            F.aggregate(new_turn_indices, open_window(self.n_borrowed), add_turn),
            close_windows,
        )


def _assign_runs(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a ``run``, and replicate it to the later runs that may need it as context.

    Only conversations that span multiple runs need their turns numbered; the rest avoid a shuffle.
    """
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.filter(F.col("n_turns") > budget.run_turns)
    )
    long_conversations = broadcast_if_small(
        long_conversations, long_conversations.count()
    )
    is_system = F.col("role") == "system"
    single_run_turns = turns.join(
        long_conversations, "conversation", "left_anti"
    ).withColumns(
        {
            "run": F.lit(0).cast("long"),
            "is_last_run": F.lit(True),
            "is_borrowed": F.lit(False),
            "is_pinned": is_system,
        }
    )

    def to_run_index(position: Column) -> Column:
        return F.floor(position / budget.run_turns)

    position = F.col("place")
    last_position = F.col("n_turns") - 1
    is_pinned = is_system & (position == 0)
    needed_until = F.when(is_pinned, last_position).otherwise(
        F.least(position + budget.history_turns, last_position)
    )
    multi_run_turns = (
        _with_turn_positions(
            turns.join(long_conversations, "conversation"), budget.run_turns
        )
        .withColumn(
            "run",
            F.explode(F.sequence(to_run_index(position), to_run_index(needed_until))),
        )
        .withColumn("is_last_run", F.col("run") == to_run_index(last_position))
        .withColumns(
            {
                "is_borrowed": F.col("run") > to_run_index(position),
                "is_pinned": is_pinned,
            }
        )
    )
    return single_run_turns.unionByName(
        multi_run_turns.select(*single_run_turns.columns)
    )


def _with_turn_positions(turns: DataFrame, block_size: int) -> DataFrame:
    """Add ``place``, each turn's 0-based index in its conversation: its block's offset plus its index in the block."""
    with_blocks = turns.withColumn(
        "block", F.struct(F.isnull("turn"), F.floor(F.col("turn") / block_size))
    )
    conversation_spec = Window.partitionBy("conversation").orderBy("block")
    offsets = with_blocks.groupBy("conversation", "block").count()
    offsets = offsets.withColumn(
        "offset", F.sum("count").over(conversation_spec) - F.col("count")
    )
    block_spec = Window.partitionBy("conversation", "block").orderBy(*_turn_order())
    position = F.col("offset") + F.row_number().over(block_spec) - 1
    return with_blocks.join(offsets, ["conversation", "block"]).withColumn(
        "place", position
    )


def _with_prefix_sums(
    turns: DataFrame, template: ChatTemplate, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per run, with its formatted ``turns`` and their exclusive token and character prefix sums."""
    formatted = turns.withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    with_sizes = formatted.withColumns(
        {
            "n_tokens": count_tokens(F.col("role"))
            + count_tokens(F.col("body"))
            + _MARKERS_PER_TURN,
            "n_chars": F.length("header") + F.length("body") + len(template.turn_end),
        }
    )
    sort_keys = F.desc("is_borrowed"), *_turn_order(), F.desc("is_pinned")
    run_spec = Window.partitionBy("conversation", "run").orderBy(*sort_keys)

    def prefix_sum(column: str) -> Column:
        return F.sum(column).over(
            run_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    turn = F.struct(
        prefix_sum("n_chars").alias("chars_before"),
        prefix_sum("n_tokens").alias("tokens_before"),
        "n_chars",
        "n_tokens",
        "is_pinned",
        "is_borrowed",
        (F.col("role") == "assistant").alias("is_target"),
        F.length("header").alias("header_chars"),
        F.length("body").alias("text_chars"),
        F.concat("header", "body", F.lit(template.turn_end)).alias("formatted"),
    )
    runs = with_sizes.withColumn("turn", turn).groupBy(
        "conversation", "run", "is_last_run"
    )
    n_borrowed = count_where(F.col("turns"), lambda turn: turn["is_borrowed"])
    return runs.agg(F.sort_array(F.collect_list("turn")).alias("turns")).withColumn(
        "n_borrowed", n_borrowed
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
