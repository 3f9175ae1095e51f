"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has three capacity limits: tokens, segments and loss tokens. It is filled greedily with the
example whose demand vector best matches the remaining capacity. Examples are hashed into pools that are
packed independently, so the result does not depend on row order or partitioning.

Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.errors import SettingsError
from spikewatch.llm.batches import rebatch_by_size
from spikewatch.llm.tokenization import ID_BYTES, tokenize_documents
from spikewatch.session import task_count

SEQUENCE_SCHEMA = """sequence_id long, ids binary, loss_mask binary, n_tokens long, n_loss_tokens long,
segments array<struct<example_id: long, start: long, length: long, offset: long, example_tokens: long>>"""

_POOLS_PER_TASK = 32
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Capacity limits, splitting and padding options for packed sequences.

    By default, an example is split only if it exceeds a limit on its own. If ``max_gap`` is set, examples are
    also split to fill gaps of more than that many tokens, which suits continuous text but not instruction data.
    Sequences are padded to ``max_tokens``, except for power-of-two lengths when ``pad_powers_of_two`` is false.
    """

    max_tokens: int = 1024
    max_segments: int = 32
    max_loss_tokens: int = 1024
    max_gap: int | None = None
    pad_id: int = 0
    pad_powers_of_two: bool = True
    pool_examples: int = 1024

    def __post_init__(self) -> None:
        if (
            min(
                self.max_tokens,
                self.max_segments,
                self.max_loss_tokens,
                self.pool_examples,
            )
            < 1
        ):
            raise SettingsError(
                "the limits of a sequence and the size of a pool must be at least 1"
            )


def pack_examples(
    examples: DataFrame,
    config: PackingConfig = PackingConfig(),
    n_examples: int | None = None,
) -> DataFrame:
    """Pack examples (see ``tokenization``) into SEQUENCE_SCHEMA rows, including every token exactly once.

    A segment holds ``length`` tokens of an example, beginning at token ``start``, placed at ``offset`` in the
    sequence. ``n_tokens`` excludes padding, which is masked out of the loss. Sequence ids are unique but not
    consecutive. Pass ``n_examples`` to avoid an expensive row count.

    Examples with null or empty token ids produce no segments. Null example ids and duplicate rows are packed
    normally, ties go to the smaller id, and other columns are ignored. Empty input returns no sequences.
    """
    n_pools = max(
        1,
        math.ceil(
            (examples.count() if n_examples is None else n_examples)
            / config.pool_examples
        ),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "ids", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for pool_id, pool_rows in groupby(rows, itemgetter("pool")):
            pieces = (
                piece
                for example in pool_rows
                for piece in _split_example(example, config)
            )
            # Long or duplicate examples can skew a pool, so process it in bounded chunks.
            chunks = batched(pieces, 4 * config.pool_examples)
            sequences = enumerate(
                (
                    sequence
                    for chunk in chunks
                    for sequence in fill_sequences(chunk, config)
                ),
                pool_id << 32,
            )
            for sequence_batch in batched(
                sequences, math.ceil(_BATCH_BYTES / ID_BYTES / config.max_tokens)
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        _build_sequence_row(*sequence, config)
                        for sequence in sequence_batch
                    ],
                    arrow_schema,
                )

    pool_col = F.pmod(F.xxhash64("example_id", "ids"), F.lit(n_pools)).alias("pool")
    return (
        examples.select(pool_col, F.col("example_id").cast("long"), "ids", "loss_mask")
        .repartition(
            max(task_count(examples.sparkSession), n_pools // _POOLS_PER_TASK), "pool"
        )
        .sortWithinPartitions("pool", "example_id", "ids", "loss_mask")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, config: PackingConfig
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row, append ``eos_id``, and pack the result with ``pack_examples``.

    Null or empty text produces only ``eos_id``. Long text is split across as many sequences as needed.
    """
    return pack_examples(
        tokenize_documents(docs, tokenizer_path, eos_id), config, docs.count()
    )


@dataclass(frozen=True)
class Piece:
    """The token range [``start``, ``end``) of an example; ``ids`` and ``loss_mask`` cover the full example."""

    example_id: int | None
    ids: bytes
    loss_mask: bytes
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this piece requires, as (tokens, segments, loss tokens)."""
        return self.end - self.start, 1, self.loss_mask.count(1, self.start, self.end)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits both limits and the remainder."""
        split_index = min(self.end, self.start + max_tokens)
        if self.loss_mask.count(1, self.start, split_index) > max_loss_tokens:
            loss_positions = np.flatnonzero(
                np.frombuffer(self.loss_mask[self.start : split_index], np.uint8) == 1
            )
            split_index = self.start + int(loss_positions[max_loss_tokens])
        example = self.example_id, self.ids, self.loss_mask
        return Piece(*example, self.start, split_index), Piece(
            *example, split_index, self.end
        )


def fill_sequences(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Greedily pack pieces into sequences. Each piece must fit in an empty sequence."""
    pieces = list(pieces)
    capacity = np.array(
        [config.max_tokens, config.max_segments, config.max_loss_tokens], float
    )
    demands = (
        np.array([piece.demand for piece in pieces], float).reshape(-1, 3).T.copy()
    )
    tokens, _, loss_tokens = demands
    # Normalize demand and remaining capacity by total capacity, and give scarcer dimensions more weight.
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while (
            remaining[0]
            and remaining[1]
            and (
                fits := pending
                & (tokens <= remaining[0])
                & (loss_tokens <= remaining[2])
            ).any()
        ):
            best_index = np.argmax((weights * remaining) @ demands * fits)
            sequence.append(pieces[best_index])
            pending[best_index] = False
            remaining -= demands[:, best_index]
        if (
            config.max_gap is not None
            and remaining[0] > config.max_gap
            and remaining.all()
            and pending.any()
        ):
            # Prefer a piece twice the gap size: its remainder is likely to fill another gap without a split.
            best_index = np.argmin(
                np.where(pending, abs(tokens - 2 * remaining[0]), np.inf)
            )
            head, pieces[best_index] = pieces[best_index].cut(
                int(remaining[0]), int(remaining[2])
            )
            demands[:, best_index] = pieces[best_index].demand
            sequence.append(head)
        yield sequence


def _split_example(example: dict, config: PackingConfig) -> Iterator[Piece]:
    n_tokens = len(example["ids"] or b"") // ID_BYTES
    mask = (
        b"\1" * n_tokens
        if example["loss_mask"] is None
        else example["loss_mask"][:n_tokens].ljust(n_tokens, b"\0")
    )
    remainder = Piece(example["example_id"], example["ids"], mask, 0, n_tokens)
    while remainder.start < remainder.end:
        head, remainder = remainder.cut(config.max_tokens, config.max_loss_tokens)
        yield head


def _build_sequence_row(
    sequence_id: int, pieces: Sequence[Piece], config: PackingConfig
) -> dict:
    ids = b"".join(
        piece.ids[ID_BYTES * piece.start : ID_BYTES * piece.end] for piece in pieces
    )
    mask = b"".join(piece.loss_mask[piece.start : piece.end] for piece in pieces)
    lengths = [piece.end - piece.start for piece in pieces]
    should_pad = config.pad_powers_of_two or len(mask).bit_count() > 1
    n_padding = config.max_tokens - len(mask) if should_pad else 0
    return {
        "sequence_id": sequence_id,
        "ids": ids + config.pad_id.to_bytes(ID_BYTES, "little") * n_padding,
        "loss_mask": mask + bytes(n_padding),
        "n_tokens": len(mask),
        "n_loss_tokens": mask.count(1),
        "segments": [
            (piece.example_id, piece.start, length, offset, len(piece.loss_mask))
            for piece, length, offset in zip(
                pieces, lengths, accumulate(lengths, initial=0)
            )
        ],
    }
