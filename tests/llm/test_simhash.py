"""Tests for SimHash fingerprints, anchors and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spikewatch.llm import queries
from spikewatch.llm.batches import rebatch_by_key
from spikewatch.llm.components import connected_components
from spikewatch.llm.covering import FieldCode, choose_field_codes, build_field_codes
from spikewatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import make_df, run_sql, collect_sorted_rows
from tests.llm.texts import make_edge_case_documents_df, make_edge_case_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def flip_random_bits(rng, value, n_bits, bit_positions=range(64)):
    return (value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))) % 2**64


def to_signed_int64(values):
    return {(value + 2**63) % 2**64 - 2**63 for value in values}


def test_anchors_cover_all_bit_strings_and_all_nearby_anchors_are_probed(spark):
    code, value = FieldCode(0, 9, 1), F.col("id")
    rows = (
        spark.range(512).select(value, code.home(value), code.visits(value)).collect()
    )
    anchors = {assigned_anchor for _, assigned_anchor, _ in rows}
    assert len(anchors) == code.n_anchors == 64
    for value, assigned_anchor, probed_anchors in rows:
        assert (value ^ assigned_anchor).bit_count() <= 1
        assert sorted(probed_anchors) == sorted(
            anchor for anchor in anchors if (value ^ anchor).bit_count() <= 2
        )


def test_larger_corpora_get_more_anchors():
    assert [
        len(choose_field_codes(4, n_fingerprints)) for n_fingerprints in (10**6, 10**10)
    ] == [3, 2]


@pytest.mark.parametrize(("distance", "n_fields"), [(4, 3), (4, 2), (1, 3), (6, 3)])
def test_links_fingerprints_at_max_hamming_distance_but_not_beyond(
    spark, distance, n_fields
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(400)] + [0, UINT64_MASK]
    fingerprints = to_signed_int64(
        centres
        + [
            flip_random_bits(rng, centre, distance + i % 2)
            for i, centre in enumerate(centres)
        ]
    )
    edges = link_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        build_field_codes(distance, n_fields),
    )
    assert (
        reference_connected_components(collect_sorted_rows(edges))
        == reference_connected_components(
            find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), distance)
        )
        != {}
    )


@pytest.mark.usefixtures("tiny_parts")
def test_skewed_anchors_are_tiled_without_losing_edges(spark):
    rng = random.Random(0)
    fingerprints = to_signed_int64(
        flip_random_bits(rng, 0xDEADBEEF, 5, range(20, 64)) for _ in range(500)
    )
    edges = link_fingerprints(make_df(spark, zip(fingerprints), "fingerprint long"), 4)
    expected = reference_connected_components(
        find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), 4)
    )
    assert (
        dict(collect_sorted_rows(connected_components(edges))) == expected
        and 50 < len(expected) < 500
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(50), 2)]
    assert link_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long"), 4
    ).count() < 10 * len(fingerprints)


@pytest.mark.usefixtures("tiny_parts")
def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 2000), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(300, 700) if leaf != 500),
        (1, 2),
        (2, 1),
        (-1, 3),
    ]
    assert dict(
        collect_sorted_rows(
            connected_components(make_df(spark, [*edges, (9, 9)], "a long, b long"))
        )
    ) == reference_connected_components(edges)


def test_rebatch_splits_only_at_key_boundaries():
    batch_keys = [1, 1], [1], [], [2, 2], [2, 3, 4], [4]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents_df(spark)
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    min_doc_ids = {
        fingerprint: min(
            (i for i, other in rows if other == fingerprint and i is not None),
            default=None,
        )
        for _, fingerprint in rows
    }
    actual = [
        (doc_id, fingerprint & UINT64_MASK, group)
        for doc_id, fingerprint, group in collect_sorted_rows(
            find_near_duplicate_groups(docs)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        (
            (doc_id, fingerprint, min_doc_ids[fingerprint])
            for doc_id, fingerprint in rows
        ),
        key=repr,
    )

    deduplicated = drop_near_duplicates(docs)
    retained_rows = [
        (reference_fingerprint(text), doc_id)
        for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
    ]
    assert deduplicated.columns == docs.columns and sorted(retained_rows) == sorted(
        min_doc_ids.items()
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, sample_tables):
    texts = collect_sorted_rows(
        run_sql(sample_tables, "SELECT doc_id, text FROM documents")
    )
    fingerprints = {i: reference_fingerprint(text) for i, text in texts}
    roots = reference_connected_components(find_near_duplicate_pairs(fingerprints, 4))
    expected = sorted(
        (i, f"{fingerprint:016x}", roots.get(i, i))
        for i, fingerprint in fingerprints.items()
    )
    assert (
        sorted(collect_sorted_rows(queries.near_duplicates(spark, sample_tables)))
        == expected
        and roots
    )
