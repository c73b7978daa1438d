"""Tests for suffix sorting and removal of spans that appear in earlier documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list

from shopsift.llm import parcels, queries, repeated_spans
from shopsift.llm.repeated_spans import find_anchored_fragments, remove_repeated_spans
from shopsift.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_text_batch,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
    reference_span_dedup,
)


def assert_matches_reference(spark, rows, length=50, **options):
    actual = collect_dicts(
        remove_repeated_spans(
            with_clashing_columns(documents(spark, rows)), length, **options
        )
    )
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept"],
        )
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_span_dedup(rows, length), key=repr
    )
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"\0", b"\xff", b"\0" * 40, b"ab" * 45, b"a" * 100]
        ),
        max_size=14,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    data = b"".join(parts)
    buckets = SuffixSorter(make_text_batch(data)).buckets(np.arange(len(data)), size=16)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_buckets_stay_below_twice_target_size():
    texts = make_text_batch(generate_prose(1, 20_000))
    sizes = [
        len(bucket)
        for bucket in SuffixSorter(texts).buckets(np.arange(len(texts.data)), size=4096)
    ]
    assert sum(sizes) == len(texts.data) and max(sizes) < 2 * 4096


@pytest.mark.parametrize("length", [8, 9, 23, 50])
def test_identical_windows_share_anchor_and_fragments_cover_all_windows(length):
    texts = make_text_batch(
        generate_prose(1),
        None,
        "x" * 300,
        "short",
        generate_prose(2, 9) + generate_prose(1),
        "y" * length,
    )
    data = texts.data.tobytes()
    anchor_by_window = {}
    window_starts = []
    for start, size, anchor in zip(*find_anchored_fragments(texts, length)):
        for window_start in range(start, start + size - length + 1):
            assert (
                anchor_by_window.setdefault(
                    data[window_start : window_start + length], anchor
                )
                == anchor
            )
            window_starts.append(window_start)
    assert window_starts == [
        offset
        for doc_start, doc_end in zip(texts.offsets, texts.offsets[1:])
        for offset in range(doc_start, doc_end - length + 1)
    ]


def test_removes_only_spans_of_at_least_50_bytes(spark):
    passage = generate_prose(1)
    rows = [
        (1, passage),
        (2, f"<{passage[:50]}>"),
        (3, f"({passage[60:109]})"),
        (4, passage[:25]),
        (5, passage[25:50]),
    ]
    assert assert_matches_reference(spark, rows) == {
        1: [],
        2: [(1, 51)],
        3: [],
        4: [],
        5: [],
    }


def test_handles_edge_case_rows(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (1, None),
        (2, ""),
        (3, text_a + text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (4, f"x{text_b}"),
        (9, text_b),
    ]
    rows += [
        (None, text_b),
        (None, text_c),
        (None, text_c),
        (-(2**63), "é" * 40),
        (2**62, "ĩ" + "é" * 30 + "è"),
    ]
    assert assert_matches_reference(spark, rows)[3] == []
    assert assert_matches_reference(spark, []) == {}


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_texts_with_same_id_stay_distinct_on_hash_collision(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(repeated_spans, "MAX_BROADCAST_ROWS", broadcast_rows)
    hashed_df = (
        spark.range(300_000)
        .selectExpr("sha2(string(id), 256) AS text")
        .selectExpr("text", "hash(text) AS short")
    )
    text_a, text_b = (
        hashed_df.groupBy("short")
        .agg(collect_list("text").alias("all"))
        .filter("size(all) = 2")
        .first()
        .all
    )
    assert_matches_reference(
        spark, [(1, text_a), (2, text_a), (2, text_b), (None, text_a), (None, text_b)]
    )


def test_handles_very_long_and_periodic_texts(spark):
    long_text = generate_prose(1, 150_000)
    assert_matches_reference(
        spark,
        [
            (1, long_text),
            (2, long_text[300_000:] + long_text[:1000]),
            (3, "ab " * 40_000),
            (4, "x" + "ab " * 50_000),
        ],
    )


def test_handles_frequent_spans_in_varying_contexts(spark):
    passage = generate_prose(0, 40)
    line = "thirty bytes of one common line"
    rows = [
        (i, generate_prose(i, 12) + passage + generate_prose(-i, 5))
        for i in range(1, 900)
    ]
    rows += [
        (1000 + i, generate_prose(i % 600, 4) + line + generate_prose(i % 500, 4))
        for i in range(1500)
    ]
    assert_matches_reference(
        spark,
        rows + [(5000 + i, generate_prose(7)) for i in range(900)],
        shard_bytes=1 << 16,
    )


def test_window_shared_by_all_shards_does_not_cause_skew(spark, monkeypatch):
    def by_bucket_spy(func, blocks_df, *args, **kwargs):
        if getattr(func, "__name__", None) == "find_repeats":
            bucket_row_counts.extend(
                count
                for _, count in collect_tuples(blocks_df.groupBy("bucket").count())
            )
        return parcels.by_bucket(func, blocks_df, *args, **kwargs)

    bucket_row_counts = []
    monkeypatch.setattr(repeated_spans, "by_bucket", by_bucket_spy)
    # The input splits into 200 shards, and six records for one window are enough to fill a block.
    assert_matches_reference(
        spark,
        [(doc_id, generate_prose(0)[:50]) for doc_id in range(2000)],
        shard_bytes=500,
    )
    assert max(bucket_row_counts) < 20


def test_handles_densely_overlapping_short_windows(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", k=rng.randrange(200))))
        for doc_id in range(300)
    ]
    assert_matches_reference(spark, rows, length=10, shard_bytes=512)


def test_query_matches_brute_force_reference(spark, given_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in reference_span_dedup(
            read_rows(given_tables, "documents", "doc_id", "text")
        )
    ]
    assert collect_tuples(queries.repeated_passages(spark, given_tables)) == sorted(
        expected
    )
