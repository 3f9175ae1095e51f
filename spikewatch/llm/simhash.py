"""SimHash near-duplicate detection, using covering-code anchors as blocking keys for exact Hamming search.

Fingerprints are deduplicated before comparison. Skewed anchors are split into tiles that are distributed
across tasks, and each task emits only the edges needed to preserve its connected components.

Charikar, "Similarity estimation techniques from rounding algorithms", 2002.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.batches import iter_utf8_bytes, rebatch_by_key
from spikewatch.llm.components import connected_components
from spikewatch.llm.corpus import (
    ID,
    ROW,
    ROW_KEY,
    deduplicate_documents,
    row_key,
    text_or_empty,
)
from spikewatch.llm.covering import FieldCode, choose_field_codes
from spikewatch.operators.skew import PART, Salting, get_rows_per_part
from spikewatch.session import task_count
from spikewatch.sources.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 65_536
_LINK_BATCH_SIZE = 500_000
_TILE_SIDE = 4096
_PROBES_PER_TASK = 2_000_000


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 shingle hashes, including duplicates.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` forms
    a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)),
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with the smallest id in its group as ``component_id``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null and empty texts are linked like any other, and long texts are not truncated. Every row is returned,
    including duplicates, and grouping depends only on the text. A group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    clustered = Salting.of(fingerprints, "fingerprint").join(
        fingerprints, representatives
    )
    return clustered.select(
        f"{ROW_KEY}.{ID}", "fingerprint", F.col("leader")[ID].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept (nulls last). Ties are broken by hashes of the text and other columns.
    """
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    keys_to_keep = representatives.filter(F.col("first") == F.col("leader")).select(
        F.col("leader").alias(ROW_KEY)
    )
    return (
        deduplicate_documents(docs)
        .join(keys_to_keep, ROW_KEY, "left_semi")
        .select(f"{ROW}.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, codes: Sequence[FieldCode] | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as linking all distinct pairs within ``max_distance``."""
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    codes = codes or choose_field_codes(max_distance, n_fingerprints)
    bits = F.col("fingerprint")

    def explode_home_anchors(df: DataFrame) -> DataFrame:
        return df.select(
            bits,
            F.explode(F.array(*(code.home(bits) for code in codes))).alias("anchor"),
        )

    def explode_probe_anchors(df: DataFrame) -> DataFrame:
        return df.select(
            bits,
            F.explode(F.concat(*(code.visits(bits) for code in codes))).alias("anchor"),
        )

    tile_size = min(_TILE_SIDE, get_rows_per_part(spark))
    home_salting, probe_salting = (
        Salting.of(fingerprints, "anchor", expand, tile_size)
        for expand in (explode_home_anchors, explode_probe_anchors)
    )

    def assign_tiles(df: DataFrame, is_home: bool) -> DataFrame:
        """Assign rows to tiles. Each pairs one salt bucket of an anchor's home rows with one of its probe rows."""
        df = df.withColumn("tile", F.col("anchor"))
        for salting, is_salted_side, shift in (
            (home_salting, is_home, 38),
            (probe_salting, not is_home, 51),
        ):
            if salting.is_needed:
                df = salting.scatter(df) if is_salted_side else salting.replicate(df)
                tile = F.col("tile").bitwiseXOR(
                    F.shiftleft(F.col(PART).cast("long"), shift)
                )
                df = df.withColumn("tile", tile).drop(PART)
        return df.select("tile", F.lit(is_home).alias("is_home"), bits)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(tiles, max_distance)
            for tiles in rebatch_by_key(batches, "tile")
        )

    n_probes = int(n_fingerprints * sum(code.mean_visits for code in codes))
    return (
        assign_tiles(explode_home_anchors(fingerprints), True)
        .unionByName(assign_tiles(explode_probe_anchors(fingerprints), False))
        .repartition(max(task_count(spark), n_probes // _PROBES_PER_TASK), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "a long, b long")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the minimum row key per fingerprint (``first``) and its group (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise SettingsError(
            "a shingle needs a word, and the distance must be from 0 to 8 bits"
        )
    fingerprints = materialize(
        docs.select(
            row_key(docs),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(ROW_KEY).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(components, "fingerprint")
    min_keys = materialize(linked.groupBy("root").agg(F.min("first").alias("leader")))
    clustered = Salting.of(components, "root").join(components, min_keys).drop("root")
    representatives = distinct.join(clustered, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
    return fingerprints, materialize(representatives)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little", signed=True
    )


def _spanning_links(tiles: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component within these tiles."""
    tile_ids, is_home, bits = (
        tiles[name].to_numpy() for name in ("tile", "is_home", "fingerprint")
    )
    fingerprints, nodes = np.unique(bits, return_inverse=True)
    roots = np.arange(len(fingerprints))
    for home_rows, probe_rows in _iter_near_pairs(
        tile_ids, is_home, bits.view(np.uint64), max_distance
    ):
        _merge_components(roots, nodes[home_rows], nodes[probe_rows])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _iter_near_pairs(
    tile_ids: np.ndarray, is_home: np.ndarray, bits: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of matching (home, probe) row indices. Step n compares each probe with its tile's nth home row."""
    home_rows, probe_rows = np.flatnonzero(is_home), np.flatnonzero(~is_home)
    cursors, ends = (
        np.searchsorted(tile_ids[home_rows], tile_ids[probe_rows], side)
        for side in ("left", "right")
    )
    pairs, n_pairs = [], 0
    while len(active := np.flatnonzero(cursors < ends)):
        probe_rows, cursors, ends = probe_rows[active], cursors[active], ends[active]
        candidate_rows = home_rows[cursors]
        matches = np.flatnonzero(
            np.bitwise_count(bits[candidate_rows] ^ bits[probe_rows]) <= max_distance
        )
        pairs.append(np.stack([candidate_rows[matches], probe_rows[matches]]))
        cursors = cursors + 1
        n_pairs = n_pairs + len(matches)
        if n_pairs >= _LINK_BATCH_SIZE:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair of nodes in place, so that ``roots`` maps every node to the smallest node in its component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
