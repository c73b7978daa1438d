"""Tests that compare token IDs with the SentencePiece library and brute-force segmentation."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopsift.llm import queries
from shopsift.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    SPACE_MARKER,
    PieceModel,
    load_piece_model,
)
from shopsift.llm.pieces import PieceTokenizer, decode_tokens, encode_documents
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    make_text_batch,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceTokenizer(load_piece_model(model_file))


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(f" \t\n\rate.,-<>s{SPACE_MARKER}é🙂", max_size=60),
        max_size=5,
    )
)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(codec, library, texts):
    encoded = codec.encode(make_text_batch(*texts))
    assert codec.decode(encoded).to_arrow().to_pylist() == [
        text.encode() for text in texts
    ]
    for text, token_ids in zip(texts, encoded.to_pylist()):
        assert library.decode(token_ids) == text and (
            SPACE_MARKER in text or token_ids == library.encode(text)
        )


def test_concatenated_pieces_and_repeated_characters_match_sentencepiece(
    codec, library
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(codec.model.pieces, k=20)) for _ in range(2000)]
    texts += [
        char * count + suffix
        for char in " -=a."
        for count in range(70)
        for suffix in ("", "the")
    ]
    assert codec.encode(make_text_batch(*texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_each_trie_node_is_visited_once(codec):
    text = "internal interest in internals interest inter"
    visited_before = codec.nodes_visited
    codec.encode(make_text_batch(text, text))
    assert codec.nodes_visited - visited_before == len(
        {word[:end] for word in text.split() for end in range(len(word) + 1)}
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(2)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(15)),
        }
    )
    scores = [-rng.randint(1, 9) for _ in pieces]
    model = PieceModel(
        pieces + [""] * 256,
        scores + [0] * 256,
        range(len(pieces), len(pieces) + 256),
        False,
        False,
    )

    def compute_best_score(word):
        candidate_scores = (
            score + compute_best_score(word[len(piece) :])
            for piece, score in zip(pieces, scores)
            if word.startswith(piece)
        )
        return max(candidate_scores, default=0)

    words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(300)]
    for word, token_ids in zip(
        words, PieceTokenizer(model).encode(make_text_batch(*words)).to_pylist()
    ):
        assert "".join(pieces[token_id] for token_id in token_ids) == word and sum(
            scores[token_id] for token_id in token_ids
        ) == compute_best_score(word)
    assert PieceTokenizer(model).encode(make_text_batch("aé")).to_pylist() == [
        [0, len(pieces) + 0xC3, len(pieces) + 0xA9]
    ]


def test_rejects_model_that_normalizes_input(model_file, tmp_path):
    # Append a synthetic normalizer protobuf message that enables whitespace collapsing.
    (tmp_path / "squeezing.model").write_bytes(
        Path(model_file).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="rewrites its input"):
        load_piece_model(str(tmp_path / "squeezing.model"))


def test_handles_edge_case_rows(spark, codec):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, " a\0 ")] * 2,
        (4, generate_prose(1, 100_000)),
        (5, "ab" * 200_000),
    ]
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, rows)), codec.model
    )
    actual = collect_tuples(
        encoded_df, "doc_id", decode_tokens("token_ids", codec.model), "round_trip"
    )
    assert actual == [(doc_id, text or "", True) for doc_id, text in rows]
    assert encode_documents(documents(spark, []), codec.model).isEmpty()


def test_decodes_edge_case_token_ids(spark, codec, library):
    token_id_lists = [
        None,
        [],
        [library.bos_id(), None, -1, 10**6, *library.encode("hi")],
        [codec.model.byte_ids[0xFF]],
    ]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "number int, ids array<int>"
    )
    assert [
        text
        for _, text in collect_tuples(df, "number", decode_tokens("ids", codec.model))
    ] == ["", "", "hi", "�"]


def test_query_matches_sentencepiece(spark, given_tables, library):
    rows = read_rows(given_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, token_ids := library.encode(text), len(token_ids), True)
        for doc_id, text in rows
    ]
    assert collect_tuples(queries.document_tokens(spark, given_tables)) == sorted(
        expected
    )
