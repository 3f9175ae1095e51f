"""Tokenize texts into training examples using a Hugging Face ``tokenizers`` file.

Each example has an ``example_id``, token ``ids`` packed into a binary value as little-endian uint32, and a
``loss_mask`` with one byte per token, set to 1 if the token contributes to the loss. A null mask means that
all tokens contribute.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikewatch.llm.batches import (
    rebatch_by_size,
    concat_with_offsets,
    cache_per_worker,
    iter_utf8_bytes,
)
from spikewatch.llm.corpus import ID, TEXT, text_or_empty

ID_BYTES = 4

_CHUNK_BYTES = 3 << 20
# Maximum size of the word and token id cache that an encoder retains between batches.
_REMEMBERED_BYTES = 32 << 20
_WORD_BATCH_SIZE = 4096


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> DataFrame:
    """Tokenize each row's full text into one unmasked example ending in ``eos_token_id``. Null is treated as empty."""
    get_encoder = cache_per_worker(
        docs.sparkSession,
        CachingEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in rebatch_by_size(batches, TEXT, _CHUNK_BYTES):
            ids = encoder.encode(iter_utf8_bytes(batch[TEXT]))
            ids_with_eos = pc.binary_join_element_wise(
                ids, eos_token_id.to_bytes(ID_BYTES, "little"), b""
            )
            yield pa.record_batch({"example_id": batch[ID], "ids": ids_with_eos})

    texts = docs.select(F.col(ID).cast("long").alias(ID), text_or_empty().alias(TEXT))
    return texts.mapInArrow(tokenize, "example_id long, ids binary").withColumn(
        "loss_mask", F.lit(None).cast("binary")
    )


def tokenize_instructions(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row of ``example_id``, ``text`` and ``loss_spans``, such as a chat window, into one example.

    Spans have a ``start`` and ``length`` in code points and must be sorted and non-overlapping; null means no
    spans. Text is split at span boundaries before tokenization, so no token is partially masked.
    """
    get_encoder = cache_per_worker(
        df.sparkSession,
        CachingEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in rebatch_by_size(batches, TEXT, _CHUNK_BYTES):
            row_segments = list(
                map(
                    _split_at_spans,
                    batch[TEXT].to_pylist(),
                    batch["loss_spans"].to_pylist(),
                )
            )
            encoded = iter(
                encoder.encode(
                    text for segments in row_segments for text in segments
                ).to_pylist()
            )
            ids = [[next(encoded) for _ in segments] for segments in row_segments]
            masks = [
                [
                    bytes([i % 2]) * (len(part) // ID_BYTES)
                    for i, part in enumerate(parts)
                ]
                for parts in ids
            ]
            joined = [
                pa.array(map(b"".join, column), pa.binary()) for column in (ids, masks)
            ]
            yield pa.record_batch(
                [batch["example_id"], *joined], ["example_id", "ids", "loss_mask"]
            )

    texts = df.select(
        F.col("example_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias(TEXT),
        "loss_spans",
    )
    return texts.mapInArrow(tokenize, "example_id long, ids binary, loss_mask binary")


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word. Output matches encoding with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: Iterable[bytes]) -> pa.Array:
        # Arrow's memory pool would otherwise retain the previous batch's peak allocation.
        pa.default_memory_pool().release_unused()
        data, text_starts = concat_with_offsets(texts)
        is_start = (
            _mark_word_starts(data)
            if self._splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary)
        list_offsets = np.searchsorted(starts, text_starts).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, ids.take(words.indices)), b""
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. A full cache evicts the newest first, as early words tend to be common."""
        # Reverse the lookup so that the hash table is built on the smaller side.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._asked(words.take(cache_misses)), pa.binary())]
        )
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                column[: len(column) * 3 // 4] for column in (self._words, self._ids)
            )
        return ids

    def _asked(self, words: pa.Array) -> Iterator[bytes]:
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
            texts = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield from [array("I", encoding.ids).tobytes() for encoding in encodings]


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer uses standard byte-level splitting, and so splits at all ``_mark_word_starts``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_boundary_sensitive_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search("[ \n.,]", token["content"])
        for token in config["added_tokens"]
    )
    return is_standard and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_boundary_sensitive_token
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: spaces and newlines after a visible character, and periods and commas after a-z."""
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    ends_visible_char = (data > ord(" ")) & (data <= ord("~"))
    # These UTF-8 lead bytes start the two-byte characters from U+00C0 onward, none of which is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        ends_visible_char[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_start


def _split_at_spans(text: str, spans: list[dict] | None) -> list[bytes]:
    """Split the text into UTF-8 segments that alternate between outside and inside a span."""
    boundaries = [
        offset
        for span in spans or ()
        for offset in (span["start"], span["start"] + span["length"])
    ]
    return [
        text[start:end].encode() for start, end in pairwise([0, *boundaries, len(text)])
    ]
