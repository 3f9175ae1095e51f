"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spikewatch.llm import queries
from spikewatch.llm.chat import format_windows
from spikewatch.llm.corpus import get_tokenizer_path
from spikewatch.llm.quality import DEFAULT_RULES, apply_cascade
from spikewatch.sources.inputs import read_table
from spikewatch.sources.scratch import materialize
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

CLEAN_TEXTS = [generate_text(i, 8) for i in range(100)]
TOXIC_TEXTS = [f"{generate_text(-i, 8)} You dolts." for i in range(1, 31)]
LONG = generate_text("long", 300)
OWN = generate_text("own", 6)
FILTER_TRIGGER_TEXTS = [
    "too short",
    "spam " * 80,
    LONG,
    LONG + " Appended.",
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} {OWN}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, CLEAN_TEXTS + TOXIC_TEXTS + FILTER_TRIGGER_TEXTS
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in range(125)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_packed_sequences_decode_to_filtered_deduplicated_texts(spark, folder):
    pieces = sorted(
        (
            piece.example_id,
            piece.start,
            np.frombuffer(row.ids, "<u4")[piece.offset :][: piece.length].tolist(),
        )
        for row in corpus_pipeline.run(spark, folder).collect()
        for piece in row.segments
    )
    ids_by_doc = {}
    for doc_id, _, ids in pieces:
        ids_by_doc.setdefault(doc_id, []).extend(ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in ids_by_doc.items()} == {
        **dict(enumerate(CLEAN_TEXTS)),
        132: LONG,
        135: OWN,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    docs = materialize(make_edge_case_documents_df(spark))
    result = materialize(stage(spark, docs, folder))
    assert (
        materialize(stage(spark, materialize(docs.limit(0)), folder)).isEmpty()
        and not result.isEmpty()
    )
    if stage is not corpus_pipeline.pack:
        assert result.dtypes == docs.dtypes
        assert collect_sorted_rows(
            result.where("doc_id = -5"), "text"
        ) == collect_sorted_rows(docs.where("doc_id = -5"), "text")


def test_license_chat_and_quality_operators_run_entirely_in_jvm(
    spark, sample_tables, capsys
):
    windows = format_windows(read_table(spark, sample_tables, "conversations"))
    for result in (
        queries.license_labels(spark, sample_tables),
        queries.conversation_digests(windows),
    ):
        result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )

    apply_cascade(read_table(spark, sample_tables, "documents"), DEFAULT_RULES).where(
        "rejected_by IS NULL"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|RDD|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
