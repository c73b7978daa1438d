"""SentencePiece encoding and decoding using shared-prefix Viterbi.

Each task splits its texts into words, including their leading space marker, then deduplicates and sorts them. Sorted
words are the leaves of a trie in depth-first order, so each word reuses the forward scores of the prefix it shares
with the previous word, and only the remaining nodes are computed.

For a unigram model, the best path is the one with the highest total score. A BPE model adds one constraint: two
pieces may be adjacent only if applying the merges would leave them unchanged. Exactly one path satisfies it, the
model's own encoding, so the ids match those of the SentencePiece library. The only exception is U+2581, which the
library treats as a space. Here it is encoded with byte fallback, so that every text round-trips.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from shopsift.llm.arrays import list_array, lengths_to_offsets
from shopsift.llm.frames import spread
from shopsift.llm.piece_model import PieceModel
from shopsift.llm.texts import TextBatch
from shopsift.session import BATCH_SETTINGS, set_defaults

# Larger slices deduplicate more words, but need more memory.
_SLICE_BYTES = 3 << 20
_MAX_CACHE_ENTRIES = 400_000
# Sentinel for an out-of-vocabulary character or the start of a word. Any piece may follow it.
_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0

LatticeEdge = tuple[int, int, float]


class PieceTokenizer:
    """Encodes and decodes batches with one model, caching lattice edges and merge results across batches."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.nodes_visited = 0
        self._ids = {
            piece: piece_id for piece_id, piece in enumerate(model.pieces) if piece
        }
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._unknown_edge = (1, _NO_PIECE, min(model.scores) - _UNKNOWN_PENALTY)
        self._steps: dict[str, tuple[str, list[LatticeEdge]]] = {}
        self._followers: dict[int, bool] = {}
        piece_bytes = [piece.encode() for piece in model.pieces]
        # Never split between two bytes that are adjacent in some piece, or before a UTF-8 continuation byte.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for pair in {pair for encoded in piece_bytes for pair in pairwise(encoded)}:
            self._joins[pair] = True
        for value, piece_id in enumerate(model.byte_ids):
            piece_bytes[piece_id] = bytes([value])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self.model.leading_space:
            non_empty = texts.sizes > 0
            texts = TextBatch(
                np.insert(texts.data, texts.offsets[:-1][non_empty], 32),
                lengths_to_offsets(texts.sizes + non_empty),
            )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel()[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, word_indices = TextBatch(texts.data, word_offsets).distinct()
        order = pc.sort_indices(words.to_arrow()).to_numpy()
        sorted_words = [
            word.decode(errors="surrogateescape")
            for word in words.to_arrow().take(order).to_numpy(False)
        ]
        paths = pa.array(
            self.segment(sorted_words), pa.list_(pa.int32()), size=len(sorted_words)
        )
        paths = paths.take(np.argsort(order)).take(word_indices)
        return list_array(
            paths.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)],
            paths.values,
        )

    def decode(self, ids: pa.ListArray) -> TextBatch:
        """Decode each list of token ids to bytes, skipping control ids, nulls and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        pieces = TextBatch.of(self._spellings.take(pa.array(flat_ids, mask=is_invalid)))
        offsets = pieces.offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        if self.model.leading_space:
            non_empty = starts < ends
            starts[non_empty] += pieces.data[starts[non_empty]] == 32
        return pieces.cut(starts, ends)

    def segment(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Yield the token ids on each word's Viterbi path. If the words are sorted, each trie node is visited once."""
        step_cache = self._steps
        pair_cache = self._followers
        stride = len(self.model.pieces) + 1
        # One entry per node from the root down: (best score, last piece id, piece length, matcher state).
        path, prev_word = [(0.0, _NO_PIECE, 0, "")], ""
        for word in words:
            depth = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                depth += 1
            del path[depth + 1 :]
            state, prev_word = path[-1][3], word
            self.nodes_visited += len(word) - depth
            for character in word[depth:]:
                state, edges = step_cache.get(state + character) or self._step(
                    state + character
                )
                best = None
                for length, piece_id, score in edges:
                    prev_node = path[-length]
                    allowed = pair_cache.get(prev_node[1] * stride + piece_id)
                    if allowed is None:
                        allowed = pair_cache[prev_node[1] * stride + piece_id] = (
                            self._may_follow(prev_node[1], piece_id)
                        )
                    if allowed and (best is None or prev_node[0] + score > best[0]):
                        best = (prev_node[0] + score, piece_id, length, state)
                path.append(best)
            yield self._traced(word, path)
            if len(step_cache) + len(pair_cache) > _MAX_CACHE_ENTRIES:
                step_cache.clear()
                pair_cache.clear()

    def _traced(self, word: str, path: list[tuple]) -> list[int]:
        ids, depth = [], len(word)
        while depth:
            _, piece_id, length, _ = path[depth]
            depth -= length
            if piece_id == _NO_PIECE:
                ids.extend(
                    self.model.byte_ids[value]
                    for value in word[depth].encode(errors="surrogateescape")[::-1]
                )
            else:
                ids.append(piece_id)
        return ids[::-1]

    def _step(self, tail: str) -> tuple[str, list[LatticeEdge]]:
        """Return the longest suffix of ``tail`` that starts a piece, and edges for its suffix pieces, longest first."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        piece_ids = [self._ids[suffix] for suffix in suffixes if suffix in self._ids]
        edges = [
            (len(self.model.pieces[piece_id]), piece_id, self.model.scores[piece_id])
            for piece_id in piece_ids
        ]
        if tail[-1] not in self._ids:
            edges.append(self._unknown_edge)
        step = self._steps[tail] = (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            edges,
        )
        return step

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether the model can emit these two pieces consecutively."""
        if not self.model.merges:
            return True
        expected = [
            self.model.pieces[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE
        ]
        symbols = list("".join(expected))
        ids = self._ids
        scores = self.model.scores
        while len(symbols) > 1:
            merge_scores = [
                scores[ids[pair]] if pair in ids else -math.inf
                for pair in map("".join, pairwise(symbols))
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == expected


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Produces one row per input row, including duplicates and null ids; other columns are ignored. A null text is treated
    as empty and has no tokens. Texts and words are never truncated. Ties between paths favour the longest last piece.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or PieceTokenizer(model)
            texts = TextBatch.of(batch["text"])
            for rows in texts.slices(_SLICE_BYTES, len(texts)):
                ids = tokenizer.encode(texts[rows])
                round_trip = pc.equal(
                    tokenizer.decode(ids).to_arrow(), texts[rows].to_arrow()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "token_ids": ids,
                        "round_trip": round_trip,
                    }
                )

    set_defaults(docs.sparkSession, BATCH_SETTINGS)
    input_df = spread(docs).select("doc_id", col("text").cast("binary"))
    encoded = input_df.mapInArrow(
        encode_batches,
        f"doc_id {input_df.dtypes[0][1]}, token_ids array<int>, round_trip boolean",
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def decode_tokens(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode lists of token ids to text. A null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = PieceTokenizer(model)
        for ids in batches:
            yield tokenizer.decode(ids).to_arrow().cast(pa.binary())

    return make_valid_utf8(
        arrow_udf(decode_batches, "binary")(token_ids).cast("string")
    )
