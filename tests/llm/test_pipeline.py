"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import re
import statistics
from collections import Counter

import corpus_pipeline
from shopsift.llm import queries
from shopsift.llm.frames import stored
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    documents,
    reference_near_duplicates,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def run_pipeline_stages(spark, docs_df, data_dir):
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [collect_tuples(df, "doc_id", "text") for df in stage_dfs[1:-1]], stage_dfs[
        -1
    ]


def test_each_stage_produces_expected_output(spark, large_tables):
    docs_df = queries.read(spark, large_tables, "documents")
    (non_toxic, exact_deduped, near_deduped, sampled), encoded_df = run_pipeline_stages(
        spark, docs_df, large_tables
    )

    labels = read_rows(large_tables, "labels", "doc_id", "toxic", "quality")
    retained_docs = dict(non_toxic)
    # Low-quality text can be labelled toxic without any toxic words, so count false negatives on readable text only.
    assert (
        statistics.mean(
            doc_id in retained_docs
            for doc_id, toxic, readable in labels
            if toxic and readable
        )
        < 0.01
    )
    assert (
        statistics.mean(
            doc_id in retained_docs for doc_id, toxic, _ in labels if not toxic
        )
        > 0.99
    )
    assert exact_deduped == sorted(
        {
            re.sub(r"\s+", " ", row[1], flags=re.ASCII): row
            for row in reversed(non_toxic)
        }.values()
    )
    assert near_deduped == [
        row
        for row, reference_row in zip(
            exact_deduped, reference_near_duplicates(exact_deduped)
        )
        if reference_row["kept"]
    ]
    assert (
        set(sampled) < set(near_deduped)
        and max(Counter(sampled).values()) == queries.DEFAULT_MIXTURE.max_epochs
    )
    assert collect_tuples(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in sampled
    ]
    pipeline_df = corpus_pipeline.run_pipeline(spark, large_tables)
    assert collect_tuples(pipeline_df, "doc_id", "n_tokens") == collect_tuples(
        encoded_df, "doc_id", "n_tokens"
    )


def test_handles_edge_case_rows(spark, small_tables):
    text = generate_prose(1, letters="qxz0123")
    long_text = generate_prose(2, 100_000, letters="qxz0123")
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, long_text),
        (None, "0 1", "en", "src0"),
    ]
    stage_outputs, encoded_df = run_pipeline_stages(
        spark, with_clashing_columns(documents(spark, rows)), small_tables
    )
    ids_by_stage = [
        [doc_id for doc_id, _ in stage_rows] for stage_rows in stage_outputs
    ]
    assert ids_by_stage[:3] == [
        [None, 1, 2, 3, 3, 4, 5],
        [None, 1, 3, 4, 5],
        [None, 1, 3, 5],
    ]
    assert (
        5 in ids_by_stage[3]
        and 1 not in ids_by_stage[3]
        and collect_tuples(encoded_df, "doc_id")
        == [(doc_id,) for doc_id in ids_by_stage[3]]
    )


def test_handles_empty_input(spark, small_tables):
    stage_outputs, encoded_df = run_pipeline_stages(
        spark, documents(spark, []), small_tables
    )
    assert not any(stage_outputs) and encoded_df.isEmpty()
