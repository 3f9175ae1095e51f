"""Test tokenization against the reference tokenizer, and verify packing by unpacking the sequences."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikewatch.llm import queries
from spikewatch.llm.chat import format_windows
from spikewatch.llm.corpus import get_tokenizer_path
from spikewatch.llm.packing import (
    PackingConfig,
    Piece,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from spikewatch.llm.tokenization import CachingEncoder, tokenize_instructions
from tests.helpers import make_df, run_sql, to_pandas, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)

EXAMPLES_SCHEMA = "example_id long, ids binary, loss_mask binary"
TEXT_FRAGMENTS = [*"aZé東5 \n\t.,!' \u0085 \x1c", "'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return CachingEncoder(Path(path).read_text())


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def validate_and_count_tokens(sequences, config):
    """Validate each sequence's layout and count the (example ID, position, token ID, loss mask bit) tuples."""
    token_counts = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids, offset = unpack_token_ids(row.ids), 0
        for segment in row.segments:
            assert segment.offset == offset and segment.length > 0
            for i in range(segment.length):
                token_counts[
                    segment.example_id,
                    segment.start + i,
                    ids[offset + i],
                    row.loss_mask[offset + i],
                ] += 1
            offset += segment.length
        assert (
            row.n_tokens
            == offset
            <= len(ids)
            == len(row.loss_mask)
            == config.max_tokens
        )
        assert (
            row.n_loss_tokens
            == sum(row.loss_mask)
            == sum(row.loss_mask[:offset])
            <= config.max_loss_tokens
        )
        assert len(row.segments) <= config.max_segments and set(ids[offset:]) <= {
            config.pad_id
        }
    return token_counts


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(text.encode() for text in texts).to_pylist()
    assert list(map(unpack_token_ids, encoded)) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(path, tokenizer):
    encoder = CachingEncoder(Path(path).read_text())
    with mock.patch("spikewatch.llm.tokenization._REMEMBERED_BYTES", 2000):
        for text in (generate_text(seed % 3, 10) for seed in range(7)):
            assert (
                unpack_token_ids(encoder.encode([text.encode()])[0].as_py())
                == tokenizer.encode(text).ids
            )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(path):
    definition = json.loads(Path(path).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_str(definition).encode_batch(
        list(texts), add_special_tokens=False
    )
    encoded = CachingEncoder(definition).encode(map(str.encode, texts)).to_pylist()
    assert list(map(unpack_token_ids, encoded)) == [
        encoding.ids for encoding in expected
    ]


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by length alone would put both long prompts in one sequence and each answer in a separate one.
    masks = [bytes(4) + b"\1"] * 2 + [b"\1" * 4] * 2
    pieces = [Piece(i, b"", mask, 0, len(mask)) for i, mask in enumerate(masks)]
    sequences = fill_sequences(pieces, PackingConfig(max_tokens=10, max_loss_tokens=5))
    assert [[piece.example_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


@pytest.mark.parametrize("max_gap", [None, 0])
def test_packing_respects_limits_and_packs_each_token_once(spark, max_gap):
    rng = random.Random(0)
    config = PackingConfig(64, 5, 24, max_gap, pad_id=7, pool_examples=50)
    lengths = [rng.choice([1, 2, 9, 20, 33, 64, 65, 150]) for _ in range(200)]
    masks = [
        bytes(rng.random() < loss_prob for _ in range(n))
        for n, loss_prob in zip(lengths, [0, 0.2, 0.6, 1] * 50)
    ]
    rows = [
        (i, np.arange(100, 100 + len(mask), dtype="<u4").tobytes(), mask)
        for i, mask in enumerate(masks)
    ]
    examples = make_df(
        spark, [*rows, (900, None, None), (901, b"", b"")], EXAMPLES_SCHEMA
    )
    sequences = pack_examples(examples, config).collect()
    expected = Counter(
        (i, pos, 100 + pos, bit)
        for i, mask in enumerate(masks)
        for pos, bit in enumerate(mask)
    )
    assert validate_and_count_tokens(sequences, config) == expected

    split_ids = {
        segment.example_id
        for row in sequences
        for segment in row.segments
        if segment.start
    }
    oversized_ids = {
        i for i, mask in enumerate(masks) if len(mask) > 64 or sum(mask) > 24
    }
    assert split_ids == oversized_ids if max_gap is None else split_ids > oversized_ids
    assert sorted(
        pack_examples(examples.repartition(7, "ids"), config).collect()
    ) == sorted(sequences)


def test_packs_edge_case_documents(spark, path, tokenizer):
    config = PackingConfig(max_tokens=100, max_loss_tokens=100, pool_examples=4)
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected.update((doc_id, pos, token, 1) for pos, token in enumerate(ids))
    assert (
        validate_and_count_tokens(
            pack_documents(
                make_edge_case_documents_df(spark), path, 9, config
            ).collect(),
            config,
        )
        == expected
    )
    assert pack_documents(
        make_edge_case_documents_df(spark).limit(0), path, 9, config
    ).isEmpty()


def test_packed_chat_loss_mask_covers_only_assistant_tokens(spark, path, tokenizer):
    # Synthetic conversation turns.
    turns = [
        (1, 0, "user", "Où est 東京?"),
        (1, 1, "assistant", "Très loin 🙂"),
        (2, 0, "user", "Unanswered"),
    ]
    windows = format_windows(
        make_df(spark, turns, "conv_id long, turn long, role string, text string")
    )
    examples = tokenize_instructions(
        windows.withColumn("example_id", F.col("conv_id")), path
    )
    (sequence,) = pack_examples(examples).collect()
    assert (
        tokenizer.decode(
            [
                i
                for i, bit in zip(unpack_token_ids(sequence.ids), sequence.loss_mask)
                if bit
            ]
        )
        == "Très loin 🙂"
    )
    assert len(sequence.segments) == 2


def test_packed_pieces_query_covers_all_tokens_with_little_padding(
    spark, sample_tables, tokenizer
):
    pieces = to_pandas(queries.packed_pieces(spark, sample_tables)).sort_values("start")
    for doc_id, text in collect_sorted_rows(
        run_sql(sample_tables, "SELECT doc_id, text FROM documents")
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        doc_pieces = pieces[pieces.doc_id == doc_id]
        assert [*doc_pieces.start, len(ids)] == [
            0,
            *doc_pieces.length.cumsum(),
        ] and set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(ids[start : start + n])
            for start, n in zip(doc_pieces.start, doc_pieces.length)
        ]
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()
