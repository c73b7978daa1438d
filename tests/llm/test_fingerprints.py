"""Tests for piecewise hash fingerprints and their similarity after text edits."""

from __future__ import annotations

import statistics

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shopsift.llm.arrays import GOLDEN_GAMMA, mix64
from shopsift.llm.fingerprints import (
    MAX_CHUNKS,
    compare,
    edit_distance,
    fingerprint,
    fingerprints_of,
    fingerprint_similarity,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    make_text_batch,
    documents,
    generate_prose,
    with_clashing_columns,
)

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def compute_fingerprints(*texts):
    return fingerprints_of(make_text_batch(*texts)).to_pylist()


def reference_fingerprint(data):
    windows = [
        int.from_bytes(data[max(end - 7, 0) : end].rjust(7, b"\0"), "little")
        for end in range(1, len(data) + 1)
    ]
    rolling_hashes = mix64(np.array(windows, np.uint64) + GOLDEN_GAMMA).tolist()

    def find_chunk_ends(block_size):
        boundaries, last_hash, last_end = [0], None, 0
        for end, rolling_hash in enumerate(rolling_hashes, 1):
            is_trigger = rolling_hash < 2**64 // block_size
            is_recent_repeat = rolling_hash == last_hash and end - last_end < block_size
            if (
                (is_trigger and not is_recent_repeat)
                or end - boundaries[-1] == 3 * block_size
                or end == len(data)
            ):
                boundaries.append(end)
            if is_trigger:
                last_hash, last_end = rolling_hash, end
        return boundaries[1:]

    def compute_signature(block_size):
        boundaries = sorted({0, *find_chunk_ends(block_size), len(data)})
        chunks = [
            make_text_batch(data[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return "".join(
            BASE64_ALPHABET[chunk.hashes(chunk.offsets[:1], chunk.offsets[1:])[0] >> 58]
            for chunk in chunks
        )

    block_size = 2
    while 64 * block_size < len(data) or len(find_chunk_ends(block_size)) >= MAX_CHUNKS:
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_batch_fingerprints_match_bytewise_reference():
    texts = [
        "",
        "a",
        "\0\0",
        "é🙂" * 30,
        *(generate_prose(num_words, num_words) for num_words in range(1, 400, 13)),
    ]
    texts += [generate_prose(seed, 2) * 400 for seed in range(60)]
    assert compute_fingerprints(*texts) == [
        reference_fingerprint(text.encode()) for text in texts
    ]


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                prev_row[j]
                if first_char == second_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert edit_distance(first, second) == row[-1]


def test_similarity_decreases_with_edit_size():
    scores = []
    for seed in range(1, 200):
        text = generate_prose(seed, 30 + 7 * seed)
        other = generate_prose(-seed, 30 + 7 * seed)
        mid = len(text) // 2
        original, *variants = compute_fingerprints(
            text,
            f"{text[:mid]} new {text[mid:]}",
            text[:mid],
            text[:mid] + other[mid:],
            other,
        )
        assert all(
            compare(original, variant) == compare(variant, original)
            for variant in variants
        )
        # Inserting a word changes only the surrounding chunks, regardless of text length.
        if original.split(":")[0] == variants[0].split(":")[0]:
            assert (
                edit_distance(original.split(":")[1], variants[0].split(":")[1]) <= 12
            )
        scores.append([compare(original, variant) for variant in variants])
    inserted, truncated, replaced, unrelated = zip(*scores)
    assert (
        statistics.mean(inserted)
        > 0.95
        > statistics.mean(truncated)
        > statistics.mean(replaced)
        > 0.5
    )
    assert min(replaced) > 0.3 and statistics.mean(unrelated) < 0.01


def test_repeated_word_text_stays_similar_when_half_is_replaced():
    texts = [(generate_prose(seed, 1) + " ") * 600 for seed in range(200)]
    edited_texts = [
        text[: len(text) // 2] + generate_prose(text, 600)[: len(text) // 2]
        for text in texts
    ]
    original_fingerprints = compute_fingerprints(*texts)
    edited_fingerprints = compute_fingerprints(*edited_texts)
    assert (
        statistics.mean(
            score > 0.2
            for score in map(compare, original_fingerprints, edited_fingerprints)
        )
        > 0.97
    )
    assert (
        statistics.mean(map(compare, original_fingerprints, original_fingerprints[1:]))
        < 0.02
    )


def test_handles_edge_cases(spark):
    long_text = generate_prose(1, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (3, "same"),
        (3, "same"),
        (4, long_text),
        (5, long_text + " and more"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    results = dict(collect_tuples(docs_df, "doc_id", fingerprint("text")))
    assert (
        results[1] == results[2] == "2::"
        and results[None] == results[3]
        and 0.9 < compare(results[4], results[5]) < 1
    )
    candidates_df = spark.createDataFrame(
        [(results[3],), (results[1],), (results[4],), (None,)], "other string"
    )
    assert collect_tuples(
        candidates_df, fingerprint_similarity("other", lit(results[3]))
    ) == [(None,), (0,), (0,), (1,)]
    assert documents(spark, []).select(fingerprint("text")).collect() == []
