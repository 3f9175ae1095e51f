"""Exact inner-product search with Fagin's threshold algorithm.

Queries and candidates are partitioned into blocks, and each block pair is searched independently, so neither
side is broadcast or held fully in memory. The top k results per pair are then merged in a small final ranking.

Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.operators.skew import GROUP_RANK, top_n_per_group
from spikewatch.session import task_count
from spikewatch.sources.scratch import materialize

_LONG = np.iinfo(np.int64)
_INITIAL_STRIDE = 4
_BLOCK_PAIRS_PER_TASK = 16


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each element as ``floor(scale * x)``. Return null for a null vector or any null or non-finite element."""
    doubles = embedding.cast("array<double>")
    is_valid = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(doubles, lambda x: F.floor(x * scale)))


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Each task holds
    about ``block_rows`` vectors from each side at a time.

    A query never matches its own id. Ties are broken by the smaller id, and all candidates are returned if
    there are fewer than ``k``. Rows with a null id or vector are dropped, and rows are deduplicated by id,
    keeping the maximum vector. Shorter and empty vectors are zero-padded. Scores are clamped to the int64
    range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise SettingsError("k must be at least 1")
    queries, candidates = _deduplicate_vectors(queries), _deduplicate_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    n_tasks = max(
        task_count(queries.sparkSession),
        n_query_blocks * n_candidate_blocks // _BLOCK_PAIRS_PER_TASK,
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block_id: Column, candidate_block_id: Column
    ) -> GroupedData:
        with_blocks = df.select(
            "*", query_block_id.alias("row"), candidate_block_id.alias("column")
        )
        # Assign block pairs to partitions round-robin, since hashing so few keys would leave many tasks idle.
        keyed = with_blocks.select(
            "vec_id",
            "vector",
            (F.col("row") * n_candidate_blocks + F.col("column")).alias("pair"),
        )
        return keyed.repartitionById(n_tasks, "pair").groupBy("pair")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_matches = (
        group_by_block_pair(
            queries, hash_to_block(n_query_blocks), explode_blocks(n_candidate_blocks)
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_matches = top_n_per_group(
        block_matches, ["query_id"], [F.desc("score"), "vec_id"], F.row_number(), k
    )
    return top_matches.select(
        "query_id", F.col(GROUP_RANK).alias("rank"), "vec_id", "score"
    )


class SearchResult(NamedTuple):
    rows: np.ndarray
    scores: np.ndarray
    n_seen: int


class SortedLists:
    """Index over a block of vectors, with row indices sorted by each dimension in descending and ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.concatenate([ascending[:, ::-1], ascending])

    def search(self, query: np.ndarray, k: int, excluded_id: int) -> SearchResult:
        """Find the top ``k`` rows by scanning the lists best-first with a doubling stride, scoring each row once.

        The last values read give an upper bound on the score of any unseen row. The search stops only when that
        bound is strictly below the kth score, because an unseen row with a tied score could have a smaller id.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + len(query) * (query[dimensions] < 0)
        seen = self.ids == excluded_id
        rows = np.empty(0, np.intp)
        scores = np.empty(0, query.dtype)
        depth, stride = 0, _INITIAL_STRIDE
        while not seen.all():
            scanned_rows = self.lists[list_indices, depth : depth + stride]
            was_seen = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen != was_seen)
            new_scores = self.vectors[new_rows] @ query
            meets_threshold = (
                new_scores >= scores[-1] if len(rows) == k else slice(None)
            )
            rows = np.append(rows, new_rows[meets_threshold])
            scores = np.append(scores, new_scores[meets_threshold])
            top_indices = np.lexsort((self.ids[rows], -scores))[:k]
            rows = rows[top_indices]
            scores = scores[top_indices]
            upper_bound = (
                self.vectors[scanned_rows[:, -1], dimensions] @ query[dimensions]
            )
            if len(rows) == k and upper_bound < scores[-1]:
                break
            depth, stride = depth + stride, 2 * stride
        return SearchResult(rows, scores, int(seen.sum()))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, candidates)
    )
    query_matrix, candidate_matrix = _matrix(queries["vector"], n_dims), _matrix(
        candidates["vector"], n_dims
    )
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (query_matrix, candidate_matrix)
    ]
    if math.prod(max_abs) * n_dims > _LONG.max:
        query_matrix, candidate_matrix = query_matrix.astype(
            object
        ), candidate_matrix.astype(object)

    index = SortedLists(candidates["vec_id"].to_numpy(), candidate_matrix)
    columns: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(queries["vec_id"].to_pylist(), query_matrix):
        result = index.search(query, k, query_id)
        columns["query_id"] += [query_id] * len(result.rows)
        columns["vec_id"] += index.ids[result.rows].tolist()
        columns["score"] += result.scores.clip(_LONG.min, _LONG.max).tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    is_present = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix
