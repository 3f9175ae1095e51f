"""Sharded document storage: Parquet files and a manifest that maps each file to its shard."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spikewatch.errors import SettingsError
from spikewatch.llm.corpus import ID, ROW, TEXT
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.sources import files

_MANIFEST = "manifest.json"


class ShardFile(NamedTuple):
    uri: str
    shard: int
    n_rows: int


def stored_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one for a terminator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def hash_range(text: Column, n_ranges: int) -> Column:
    """Return the index of the text's hash range, out of ``n_ranges`` equal-width ranges."""
    return F.shiftright(F.shiftrightunsigned(F.xxhash64(text), 32) * n_ranges, 32)


@dataclass(frozen=True)
class ShardSet:
    """The files of all shards, in read order. Files are immutable, so shard sets can share them."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardSet:
        manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            tuple(map(ShardFile._make, manifest["files"])),
        )

    @classmethod
    def store(
        cls, df: DataFrame, path: str, existing_files: Sequence[ShardFile] = ()
    ) -> ShardSet:
        """Write the ROW structs to a new directory, partitioned by ``shard`` and ``run``.

        The new files follow ``existing_files`` in read order. The manifest is written last, so a shard set
        can only be loaded once it is complete.
        """
        spark = df.sparkSession
        schema = df.schema[ROW].dataType
        data_path = f"{path}/data"
        run_col = "run"
        while run_col in map(str.lower, schema.names):
            run_col += "_"
        flattened = df.select(
            f"{ROW}.*", "shard", F.col("run").alias(run_col)
        ).sortWithinPartitions("shard", run_col, ID, TEXT)
        flattened.write.partitionBy("shard", run_col).parquet(
            data_path, compression="zstd"
        )

        written = spark.read.schema(
            StructType([schema[ID]]).add("shard", "integer")
        ).parquet(data_path)
        row_counts = written.groupBy("_metadata.file_path", "shard").count().collect()
        shard_set = cls(
            spark, schema, (*existing_files, *sorted(map(ShardFile._make, row_counts)))
        )
        manifest = {"schema": schema.jsonValue(), "files": shard_set.files}
        files.write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest))
        return shard_set

    def read(self) -> DataFrame:
        """Read the documents with their ``shard`` and ``slot``, the zero-based position within the shard."""
        return self.locate().select(f"{ROW}.*", "shard", "slot")

    def locate(self, file_indices: Sequence[int] | None = None) -> DataFrame:
        """Return each ROW with its ``shard``, ``slot`` and ``file`` index, for the given files (default: all)."""
        shard_offsets: Counter[int] = Counter()
        entries = []
        for index, file in enumerate(self.files):
            entries.append(
                {
                    "uri": file.uri,
                    "file": index,
                    "shard": file.shard,
                    "first_slot": shard_offsets[file.shard],
                }
            )
            shard_offsets[file.shard] += file.n_rows
        selected = (
            entries
            if file_indices is None
            else [entries[index] for index in file_indices]
        )
        lookup_schema = pa.schema(
            {
                "uri": pa.string(),
                "file": pa.int32(),
                "shard": pa.int32(),
                "first_slot": pa.int64(),
            }
        )
        file_lookup = self.spark.createDataFrame(
            pa.Table.from_pylist(selected, lookup_schema)
        )

        docs = self.spark.read.schema(self.schema).parquet(
            *(unquote(file["uri"]) for file in selected)
        )
        metadata = docs.metadataColumn("_metadata")
        df = docs.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF(ROW, "uri", "place")
        slot = (F.col("first_slot") + F.col("place")).alias("slot")
        return df.join(broadcast_if_small(file_lookup, len(selected)), "uri").select(
            ROW, "shard", slot, "file"
        )


def write_shards(
    docs: DataFrame, n_shards: int, path: str, runs_per_shard: int = 8
) -> ShardSet:
    """Write documents to shards, hash-partitioned by text so that identical texts are co-located.

    Each file holds one of ``runs_per_shard`` hash ranges, so ``reshard`` can move part of a shard without
    rewriting the rest. Input columns named ``shard`` or ``slot`` are dropped; rows are otherwise unchanged.
    """
    if min(n_shards, runs_per_shard) < 1:
        raise SettingsError("there must be at least one shard and one run in each")
    sharded = docs.drop("shard", "slot").select(
        F.struct("*").alias(ROW),
        F.pmod(F.hash(TEXT), F.lit(n_shards)).alias("shard"),
        hash_range(F.col(TEXT), runs_per_shard).alias("run"),
    )
    return ShardSet.store(sharded.hint("rebalance", "shard", "run"), path)
