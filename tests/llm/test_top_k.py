"""Tests for the top-k threshold algorithm against brute-force pairwise scoring."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from spikewatch.llm import queries, queries_sql
from spikewatch.llm.top_k import SortedLists, quantize, find_top_matches
from tests.helpers import assert_same_rows, make_df, run_sql, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"
VECTOR_BLOCKS = arrays(
    np.int64,
    st.tuples(st.integers(1, 60), st.integers(1, 4)),
    elements=st.integers(-2, 2),
)


def reference_top_k(rows, k):
    matches = []
    for query_id, query in rows:
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), i)
            for i, vector in rows
            if i != query_id
        )
        matches += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


@settings(deadline=None, database=None)
@given(VECTOR_BLOCKS, st.integers(1, 6))
def test_single_block_search_is_exact_with_ties(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    index, matches = SortedLists(ids, vectors), []
    for query_id, query in zip(ids, vectors):
        row_indices, scores, _ = index.search(query, k, query_id)
        matches += [
            (query_id, rank, *match)
            for rank, match in enumerate(zip(ids[row_indices], scores), 1)
        ]
    assert sorted(matches) == reference_top_k(list(zip(ids, vectors.tolist())), k)


def test_search_stops_early_when_upper_bound_cannot_improve_top_k():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    assert (
        SortedLists(np.arange(len(vectors)), vectors)
        .search(np.array([3, -2, 1]), 5, -1)
        .n_seen
        < 4000
    )


def test_multi_block_search_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (90, 5)).tolist()))
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    assert sorted(
        collect_sorted_rows(find_top_matches(vectors, vectors, 4, block_rows=16))
    ) == reference_top_k(rows, 4)


def test_block_pairs_are_partitioned_by_id_with_one_shuffle_per_input(spark, capsys):
    vectors = make_df(spark, [(i, [i]) for i in range(40)], VECTORS_SCHEMA)
    find_top_matches(vectors, vectors, 1, block_rows=10).explain()
    shuffles = re.findall(r"Exchange (\w+)", capsys.readouterr().out)
    assert shuffles == ["hashpartitioning", *["shufflepartitionidpassthrough"] * 2]


def test_handles_edge_case_vectors(spark):
    valid_rows = [(-1, [1, 2, 3]), (2, []), (3, [0, 0, 0]), (4, [5]), (5, [1, 2, 3])]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, (5, [1, 2, 3]), (4, [4]), (None, [9]), (6, None)],
            VECTORS_SCHEMA,
        )
    )
    assert sorted(
        collect_sorted_rows(find_top_matches(vectors, vectors, 9))
    ) == reference_top_k(valid_rows, 9)
    assert (
        find_top_matches(vectors, vectors.limit(0), 1).isEmpty()
        and find_top_matches(vectors.limit(0), vectors, 1).isEmpty()
    )


def test_large_dot_products_do_not_overflow(spark):
    candidates = make_df(
        spark,
        [(1, [2**62, 0]), (2, [2**62, 1 - 2**62]), (3, [-(2**62), 0])],
        VECTORS_SCHEMA,
    )
    matches = find_top_matches(
        make_df(spark, [(0, [4, 4])], VECTORS_SCHEMA), candidates, 3
    )
    assert collect_sorted_rows(matches, "rank", "vec_id", "score") == [
        (1, 1, 2**63 - 1),
        (2, 2, 4),
        (3, 3, -(2**63)),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = enumerate([[0.5, -0.001, 0.999], [1.0, None], [math.nan], [-math.inf], None])
    vectors = make_df(spark, rows, "i long, x array<float>").select(
        "i", quantize(F.col("x"), 256).alias("vector")
    )
    assert [vector for _, vector in collect_sorted_rows(vectors)] == [
        [128, -1, 255],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_tables), expected)
