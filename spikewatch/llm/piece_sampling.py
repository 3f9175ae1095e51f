"""Reproducible sampling and lossless decoding of SentencePiece segmentations.

Forward filtering sums the weights of all segmentations, and backward sampling draws an exact sample.
Each row is seeded from its key, so task retries and repartitioning produce the same ids.

Kudo, "Subword regularization", 2018.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from spikewatch.errors import SettingsError
from spikewatch.llm.batches import rebatch_by_size, concat_with_offsets, iter_utf8_bytes
from spikewatch.llm.corpus import ID, ROW, TEXT
from spikewatch.llm.lattice import Lattice

_CHUNK_SIZE = 256 << 10
# Log-weight penalty for byte fallback pieces, so they are used only where no other piece matches.
_BYTE_PENALTY = 50.0


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by id, with each piece's bytes (empty for control pieces) and log-probability."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    # The dummy prefix that the model prepends to every text.
    prefix: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model with byte fallback.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces in id
        order, so their probabilities are derived from that rank using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        is_byte = np.array([model.is_byte(piece_id) for piece_id in ids])
        if is_byte.sum() != 256:
            raise SettingsError(
                f"{path} has no byte fallback, so it cannot encode every text without loss"
            )

        def get_piece_bytes(piece_id: int) -> bytes:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            piece = model.id_to_piece(piece_id)
            return (
                bytes.fromhex(piece[3:-1])
                if is_byte[piece_id]
                else piece.replace("▁", " ").encode()
            )

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights[~is_byte].sum())
        pieces = tuple(map(get_piece_bytes, ids))
        return cls(
            pieces,
            scores,
            is_byte,
            b"".join(pieces[i] for i in model.encode("a")).removesuffix(b"a"),
        )

    def log_weights(self, alpha: float) -> np.ndarray:
        weights = alpha * self.log_probabilities
        return np.where(self.is_byte, weights.min() - _BYTE_PENALTY, weights)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = ID,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of the full ``text`` sampled in proportion to ``probability ** alpha``.

    ``alpha`` is the sharpness (inverse temperature): 0 samples uniformly, and a high value selects the most
    probable segmentation. Use a different ``seed`` for each epoch. Text is not normalized, and control strings
    are treated as plain text. ``round_trip`` also adds ``decoded``, the equivalent of ``decode_pieces``, without
    a second Python worker.

    Null text returns null, empty text returns no ids, and long text is never truncated. Rows with the same key
    (including null) and text get the same ids. All rows and columns are preserved, except that columns with the
    same names as the added ones are replaced. Empty input returns no rows.
    """
    if alpha < 0:
        raise SettingsError("sharpness must not be negative")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.pieces, model.log_weights(alpha))
        decode_table = _build_decode_table(model.pieces)
        batches_with_text = (
            batch.append_column(TEXT, batch[ROW].field(TEXT)) for batch in batches
        )
        for batch in rebatch_by_size(batches_with_text, TEXT, _CHUNK_SIZE):
            data, text_offsets = concat_with_offsets(
                text and model.prefix + text for text in iter_utf8_bytes(batch[TEXT])
            )
            ids, id_offsets = lattice.sample(
                data, text_offsets, batch["seed"].to_numpy()
            )
            id_lists = pa.ListArray.from_arrays(
                id_offsets.astype(np.int32), ids, mask=batch[TEXT].is_null()
            )
            decoded = (
                {
                    "decoded": _decode_ids(id_lists, decode_table, model.prefix).view(
                        pa.string()
                    )
                }
                if round_trip
                else {}
            )
            yield pa.record_batch({ROW: batch[ROW], "piece_ids": id_lists, **decoded})

    added_fields = StructType.fromDDL("piece_ids array<int>, decoded string")[
        : 1 + round_trip
    ]
    seeded_docs = docs.drop(*added_fields.names).select(
        F.struct("*").alias(ROW), F.xxhash64(F.lit(seed), key_col).alias("seed")
    )
    return seeded_docs.mapInArrow(
        encode_partition, StructType([seeded_docs.schema[ROW], *added_fields])
    ).select(f"{ROW}.*", *added_fields.names)


def decode_pieces(piece_ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text, skipping control, null and out-of-vocabulary ids. A null array returns null."""
    pieces, prefix = model.pieces, model.prefix

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(pieces)
        for id_lists in batches:
            chunks = rebatch_by_size(
                [pa.record_batch({"ids": id_lists})], "ids", _CHUNK_SIZE
            )
            texts = [
                _decode_ids(chunk["ids"], decode_table, prefix) for chunk in chunks
            ]
            yield pa.chunked_array(texts, pa.binary()).combine_chunks()

    return decode(piece_ids).cast("string")


def _build_decode_table(pieces: tuple[bytes, ...]) -> pa.Array:
    return pa.array([*pieces, b""], pa.binary())


def _decode_ids(
    id_lists: pa.ListArray, decode_table: pa.Array, prefix: bytes
) -> pa.Array:
    """Concatenate the piece bytes for each id list. Unknown ids map to the last entry of ``decode_table``."""
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
        np.int32
    )
    piece_bytes = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=id_lists.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, prefix),
        pc.binary_replace_slice(texts, 0, len(prefix), b""),
        texts,
    )
