"""Test min-cost flow against a brute-force search, and verify resharding by reading the output files."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.queries import shard_listing
from spikewatch.llm.resharding import reshard
from spikewatch.llm.shard_sets import ShardSet, write_shards
from spikewatch.llm.transport import min_cost_flow
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

AMOUNTS = arrays(np.int64, 3, elements=st.integers(0, 2))


@settings(deadline=None, database=None)
@given(
    AMOUNTS,
    AMOUNTS,
    arrays(np.int64, (3, 3), elements=st.integers(0, 9), fill=st.nothing()),
)
def test_min_cost_flow_matches_brute_force(supply, capacity, cost):
    assume(supply.sum() <= capacity.sum())
    sources = np.repeat(range(3), supply)
    assignments = (
        np.array(sinks, int) for sinks in product(range(3), repeat=len(sources))
    )
    min_cost = min(
        cost[sources, sinks].sum()
        for sinks in assignments
        if (np.bincount(sinks, minlength=3) <= capacity).all()
    )
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) <= capacity).all()
    )
    assert (flow * cost).sum() == min_cost


def test_flow_moves_only_excess_bytes_across_thousands_of_shards():
    supply = np.random.default_rng(0).integers(20 << 30, 40 << 30, 3000)
    capacity = np.full(3500, -(-supply.sum() // 3500))
    flow = min_cost_flow(supply, capacity, 1 - np.eye(3000, 3500, dtype=int))
    assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= capacity).all()
    assert flow.sum() - flow.trace() == np.maximum(supply - capacity[:3000], 0).sum()


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    texts = [generate_text(i, 1 + i % 3) for i in range(1500)]
    return write_shards(
        make_documents_df(spark, texts + texts[:300]),
        3,
        str(tmp_path_factory.mktemp("shards") / "old é"),
    )


def get_shard_sizes(shards):
    listing = to_pandas(shard_listing(shards))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in listing.groupby("shard").slot
    )
    return listing.groupby("shard")["size"].sum()


@pytest.mark.parametrize("n_shards", [2, 4])
def test_reshard_balances_shards_with_near_minimal_data_movement(
    spark, old, tmp_path, n_shards
):
    result = reshard(old, n_shards, str(tmp_path / "new"))
    new = ShardSet.load(spark, str(tmp_path / "new"))
    sizes = get_shard_sizes(new)
    assert len(sizes) == n_shards and sizes.max() < 1.01 * sizes.mean()
    assert collect_sorted_rows(new.read(), "doc_id", "text") == collect_sorted_rows(
        old.read(), "doc_id", "text"
    )

    joined = to_pandas(shard_listing(old)).merge(
        to_pandas(shard_listing(new)), on=["doc_id", "size", "text_crc32"]
    )
    assert (
        joined[joined.shard_x != joined.shard_y]["size"].sum()
        == result.moved_bytes
        < 1.02 * result.least_bytes
    )
    assert result.least_bytes == pytest.approx(
        sizes.sum() / 4 if n_shards == 4 else get_shard_sizes(old)[2], abs=4
    )
    assert set(joined.groupby("text_crc32").shard_y.nunique()) == {1}
    assert (
        len(set(old.files) - set(new.files))
        == result.n_rewritten_files
        <= len(old.files) / 2
    )


def test_shards_without_outgoing_data_are_not_rewritten(old, tmp_path):
    size_0, size_1, size_2 = get_shard_sizes(old)
    new = reshard(
        old, [size_0, size_1 + 9000, size_2 - 9000], str(tmp_path / "new")
    ).shards
    assert {file.shard for file in set(old.files) - set(new.files)} == {2}
    assert list(get_shard_sizes(new)) == pytest.approx(
        [size_0, size_1 + 9000, size_2 - 9000], abs=600
    )
    assert reshard(new, [10**9] * 3, str(tmp_path / "roomy")).shards.files == new.files
    with pytest.raises(SettingsError, match="cannot take"):
        reshard(old, [100, 100], str(tmp_path / "too small"))


def test_reshard_moves_data_to_lowest_cost_shard(old, tmp_path):
    new = reshard(
        old,
        [10**9, 10**9],
        str(tmp_path / "new"),
        lambda source, target: abs(source - target),
    ).shards
    assert get_shard_sizes(new)[0] == get_shard_sizes(old)[0]


def test_reshard_splits_duplicate_groups_larger_than_a_shard(spark, tmp_path):
    texts = [generate_text(i, 1) for i in range(1200)] + [
        generate_text("common", 1)
    ] * 600
    new = reshard(
        write_shards(make_documents_df(spark, texts), 3, str(tmp_path / "old")),
        8,
        str(tmp_path / "new"),
    ).shards
    assert get_shard_sizes(new).max() < 1.03 * get_shard_sizes(new).mean()
    assert Counter(
        text for (text,) in collect_sorted_rows(new.read(), "text")
    ) == Counter(texts)


@pytest.mark.parametrize("n_rows", [99, 0])
def test_reshard_preserves_edge_case_documents(spark, tmp_path, n_rows):
    docs = make_edge_case_documents_df(spark).limit(n_rows)
    old = write_shards(
        docs.withColumn("shard", F.lit("replaced")), 2, str(tmp_path / "old")
    )
    new = reshard(old, 5, str(tmp_path / "new")).shards
    assert collect_sorted_rows(new.read().drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    assert len(get_shard_sizes(new)) <= 5
