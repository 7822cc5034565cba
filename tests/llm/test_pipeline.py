"""Test the pipeline stages in sequence, each on the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import tables
from marketlens.sources.scratch import materialise_to_parquet
from tests.llm import plain
from tests.llm.conftest import write_corpus
from tests.llm.samples import (
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {n: generate_prose(n, 150) for n in range(100)}
    passage = generate_prose(1000, 60)
    low_quality = {n: generate_low_quality_text(n, 150) for n in range(100, 160)}
    short = {160 + n: generate_prose(160 + n, 10 + 4 * n) for n in range(10)}
    duplicates = {200: clean[1], 201: apply_random_edits(clean[2], 0, 2)}
    overlapping = {n: f"{generate_prose(n, 100)}\n{passage}" for n in (300, 301)}
    concatenated = {302: f"{clean[3]} {clean[4]}"}
    texts = clean | low_quality | short | duplicates | overlapping | concatenated
    labels = [(n, int(n not in low_quality)) for n in range(170) if n % 7]
    input_dir = write_corpus(tmp_path, documents=texts.items(), labels=labels)

    docs_df = tables.read_documents(spark, input_dir).withColumn(
        "n_chars", F.length("text")
    )
    rows_by_stage = {}
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "kept", "n_words", "n_removed"], F.lit("own"))
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise_to_parquet(stage(spark, docs_df, input_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, {
            row.doc_id: row for row in result_df.collect()
        }
    assert (
        rows_by_stage["quality_classifier"].keys() == texts.keys() - low_quality.keys()
    )
    assert (
        rows_by_stage["quality_rules"].keys()
        == rows_by_stage["quality_classifier"].keys() - short.keys()
    )
    assert (
        rows_by_stage["near_duplicates"].keys()
        == rows_by_stage["quality_rules"].keys() - duplicates.keys()
    )
    final_rows = rows_by_stage["substring_dedup"].values()
    assert {row.doc_id: row.text for row in final_rows} == clean | overlapping | {
        301: generate_prose(301, 100)
    }
    assert all(row.n_chars == len(row.text) and row.kept == "own" for row in final_rows)

    token_counts = Counter()
    for piece in corpus_pipeline.pack(spark, docs_df, input_dir).collect():
        token_counts[piece.doc_id] += len(piece.token_ids) // 4
    assert all(
        token_counts.pop(row.doc_id) > len(plain.split_words(row.text))
        for row in final_rows
    )
    assert not token_counts


@pytest.mark.parametrize(
    ("tables_dir", "has_rows"), [("odd_dir", True), ("blank_dir", False)]
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, request, tables_dir, has_rows
):
    pieces = corpus_pipeline.run(spark, request.getfixturevalue(tables_dir)).collect()
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))
    assert bool(pieces) == has_rows
