"""Sampled segmentations against listing them all, and round trips."""

import math
from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spikewatch.llm import queries
from spikewatch.llm.batches import concat_with_offsets
from spikewatch.llm.corpus import get_tokenizer_path
from spikewatch.llm.lattice import Lattice
from spikewatch.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


def iter_segmentations(text, pieces):
    if not text:
        yield ()
    for piece_id, piece in pieces.items():
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in iter_segmentations(text[len(piece) :], pieces)
            )


@pytest.mark.parametrize(
    ("text", "sharpness"),
    [(" there", 0.2), ("aaaaa", 0.0), (" é in 𐍈", 0.1), ("   a", 0.1)],
)
def test_segmentations_are_drawn_by_their_exact_probabilities(model, text, sharpness):
    n_draws, text, weights = 40_000, text.encode(), model.log_weights(sharpness)
    usable = {
        piece_id: piece
        for piece_id, piece in enumerate(model.pieces)
        if piece and piece in text
    }
    odds = {
        ids: math.exp(weights[list(ids)].sum())
        for ids in iter_segmentations(text, usable)
    }
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_draws)
    ids, offsets = Lattice(model.pieces, weights).sample(
        *concat_with_offsets([text] * n_draws), seeds
    )
    drawn = Counter(tuple(ids[start:end].tolist()) for start, end in pairwise(offsets))
    total = sum(odds.values())
    assert len(drawn) > 3 and drawn.keys() <= odds.keys()
    assert (
        max(abs(drawn[cut] / n_draws - weight / total) for cut, weight in odds.items())
        < 0.01
    )


def test_odd_texts_come_back_exactly_from_both_decoders(spark, model):
    docs = make_edge_case_documents_df(spark)
    encoded = sample_pieces(docs.withColumn("piece_ids", F.lit("replaced")), model)
    assert collect_sorted_rows(encoded.drop("piece_ids")) == collect_sorted_rows(docs)
    library = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    for text, ids, decoded in encoded.select(
        "text", "piece_ids", decode_pieces(F.col("piece_ids"), model)
    ).collect():
        assert decoded == text
        assert (
            ids is None
            if text is None
            else library.decode(ids) == text and not any(map(library.is_control, ids))
        )
    assert collect_sorted_rows(
        sample_pieces(docs, model, round_trip=True), "doc_id", "decoded"
    ) == collect_sorted_rows(docs, "doc_id", "text")
    assert sample_pieces(docs.limit(0), model).isEmpty()
    assert collect_sorted_rows(
        sample_pieces(make_documents_df(spark, ["", None]), model),
        "doc_id",
        "piece_ids",
    ) == [(0, []), (1, None)]


def test_a_long_text_without_any_break_is_sampled_whole(model):
    ids, _ = Lattice(model.pieces, model.log_weights(5.0)).sample(
        *concat_with_offsets([b"a" * 500_000]), np.array([1])
    )
    assert (
        b"".join(model.pieces[i] for i in ids) == b"a" * 500_000
        and not model.is_byte[ids].any()
    )


@pytest.mark.parametrize("limit", ["_LOT_BYTES", "_LONG_STRETCH_BYTES"])
@pytest.mark.parametrize("n_bytes", [1, 7, 500])
def test_how_the_work_is_divided_changes_no_piece(model, limit, n_bytes):
    texts = [
        (text or "").encode()
        for text in (
            *EDGE_CASE_TEXTS,
            generate_text(0, 9),
            "a" * 300,
            generate_text(1, 2),
        )
    ]
    lattice = Lattice(model.pieces, model.log_weights(0.2))
    seeds = np.arange(len(texts))
    at_once = lattice.sample(*concat_with_offsets(texts), seeds)
    with mock.patch(f"spikewatch.llm.lattice.{limit}", n_bytes):
        assert all(
            map(
                np.array_equal,
                lattice.sample(*concat_with_offsets(texts), seeds),
                at_once,
            )
        )


def test_ids_follow_from_the_key_and_the_seed_alone(spark, model):
    docs = make_documents_df(spark, [generate_text(0, 5)] * 30)

    def drawn(rows, seed=0):
        return dict(
            collect_sorted_rows(
                sample_pieces(rows, model, seed=seed), "doc_id", "piece_ids"
            )
        )

    first = drawn(docs.coalesce(1))
    assert len(set(map(tuple, first.values()))) == 30
    assert drawn(docs.repartition(5).sortWithinPartitions(F.desc("doc_id"))) == first
    assert (
        drawn(docs.filter("doc_id = 7"))
        == {7: first[7]}
        != drawn(docs.filter("doc_id = 7"), seed=1)
    )


def test_ids_that_are_no_text_spell_nothing(spark, model):
    ids = make_df(
        spark,
        [([1, model.pieces.index(b" the"), None, -4, 10**6, 2],)],
        "ids array<int>",
    )
    assert ids.select(decode_pieces(F.col("ids"), model)).collect() == [("the",)]


def test_the_query_is_lossless(spark, sample_tables):
    assert set(
        collect_sorted_rows(queries.sampled_pieces(spark, sample_tables), "lossless")
    ) == {(True,)}
