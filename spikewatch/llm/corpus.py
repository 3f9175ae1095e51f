"""Utilities for reading corpus tables and identifying documents.

A document has a ``doc_id`` and a ``text``. Ids may be null or duplicated, so operators that need to join
back to a row use its ROW_KEY, a composite key derived from both.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.operators.skew import GROUP_RANK, top_n_per_group
from spikewatch.sources import files
from spikewatch.sources.inputs import read_table, table_path

ID = "doc_id"
TEXT = "text"
ROW_KEY = "row_key"
# Struct that holds all input columns, so their names cannot collide with an operator's own columns.
ROW = "row"

# Spark reads a table this small in only one or two tasks, however expensive its texts are to process.
_SMALL_TABLE_BYTES = 16 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for Spark to split."""
    docs = read_table(spark, input_dir, "documents")
    if (
        files.get_size_bytes(spark, table_path(input_dir, "documents"))
        > _SMALL_TABLE_BYTES
    ):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, ID)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def text_or_empty() -> Column:
    return F.coalesce(TEXT, F.lit(""))


def row_key(df: DataFrame, text_hash: Column | None = None) -> Column:
    """Build a key that sorts documents by id, nulls last, breaking ties by text hash."""
    fields = F.struct(
        F.isnull(ID), ID, F.xxhash64(TEXT) if text_hash is None else text_hash
    )
    # Match the stored key's type exactly. Otherwise joins need a cast, which would shuffle the texts again.
    stored_type = f"struct<has_no_id boolean, {ID} {df.schema[ID].dataType.simpleString()}, text_hash long>"
    return fields.cast(stored_type).alias(ROW_KEY)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ROW_KEY and ROW per distinct id and text, breaking ties by a hash of the other columns."""
    keyed = docs.select(row_key(docs), F.struct("*").alias(ROW))
    other_columns = F.col(ROW).dropFields(TEXT).cast("string")
    return top_n_per_group(
        keyed, [ROW_KEY], [F.xxhash64(other_columns)], F.row_number(), 1
    ).drop(GROUP_RANK)
