"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems, and the document's score is the noisy-or
``1 - prod(1 - p)`` of all its sentences. Only documents are labelled. Training maximises the likelihood of those
labels through the noisy-or, so the model learns which sentences are toxic. A sentence with no word or stem in the
model's vocabulary scores 0, so length alone cannot make a document toxic.

A sentence ends at a line break, or at '.', '!' or '?' followed by whitespace. A text without words (null, empty or
punctuation only) has no sentences and scores 0. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, zeroifnull

from shopsift.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    struct_array,
)
from shopsift.llm.frames import spread
from shopsift.llm.texts import (
    PREFIX_MASKS,
    IS_LETTER_BYTE,
    IS_WORD_BYTE,
    Spans,
    TextBatch,
    map_texts,
)
from shopsift.llm.training import (
    Adam,
    SampleLimits,
    binary_labels,
    sample_labelled_documents,
    sigmoid,
)

THRESHOLD = 0.5
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=20_000, text_bytes=96 << 20)

_STEM_BYTES = (4, 5, 6, 7, 8)
_IS_SENTENCE_END_BYTE = np.isin(np.arange(256), list(b".!?"))
_PREFILTER_BITS = 18
_STEPS, _DECAY = 400, 1e-3
# Fraction of sentences dropped in each step, so that a feature is learnt even if it always co-occurs with others.
_DROPOUT = 0.25
# Log-likelihood ratio above which a feature is unlikely to be spurious, even among tens of thousands of candidates.
_STRONG_EVIDENCE_LLR = 10.0
_RESULT_SCHEMA = (
    "score double, sentences array<struct<start bigint, end bigint, score double>>"
)


def _build_two_byte_lowercase_table() -> np.ndarray:
    """Build a lowercase lookup table for two-byte UTF-8 characters, such as Latin, Greek and Cyrillic letters."""
    table = np.arange(1 << 16, dtype=np.uint16)
    for char in map(chr, range(0x80, 0x800)):
        if len(lowercase := char.lower().encode()) == 2:
            table[int.from_bytes(char.encode())] = int.from_bytes(lowercase)
    return table


_TWO_BYTE_LOWERCASE_TABLE = _build_two_byte_lowercase_table()


class SentenceBags(NamedTuple):
    """Documents as bags of sentences: per-document sentence counts and distinct (sentence, feature) index pairs."""

    sizes: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: sorted word and stem hashes (``cues``), their ``weights`` and a ``bias``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, texts: TextBatch, threshold: float) -> pa.Array:
        """Return each text's toxicity score and flagged sentences."""
        sentences, bags = _build_sentence_bags(texts, self.cues)
        weight_sums = np.bincount(
            bags.sentence, self.weights[bags.cue], len(sentences.starts)
        )
        logits = np.where(weight_sums > 0, self.bias + weight_sums, -np.inf)
        doc_idx = lengths_to_parent_indices(bags.sizes)
        doc_scores = 1 - np.exp(
            -np.bincount(doc_idx, np.logaddexp(0, logits), len(texts))
        )
        sentence_scores = sigmoid(logits)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        flagged_idx = np.flatnonzero(
            (doc_scores[doc_idx] >= threshold)
            & (sentence_scores >= threshold * max_scores[doc_idx])
        )
        text_starts = texts.offsets[doc_idx[flagged_idx]]
        flagged_sentences = struct_array(
            start=sentences.starts[flagged_idx] - text_starts,
            end=sentences.ends[flagged_idx] - text_starts,
            score=sentence_scores[flagged_idx],
        )
        return struct_array(
            score=doc_scores,
            sentences=list_array(
                np.searchsorted(flagged_idx, sentences.offsets), flagged_sentences
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    max_features: int = 2000,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the documents labelled in ``labels`` (``doc_id`` and ``label_col``), up to ``sample_limits``.

    The model uses at most the ``max_features`` words and stems most strongly associated with toxic documents, each
    with an L1 coefficient of up to ``l1_penalty``. Null labels are ignored, and a document with conflicting labels
    is treated as toxic. Without toxic examples, the model flags nothing.
    """
    examples = sample_labelled_documents(
        docs, binary_labels(labels, label_col), sample_limits
    )
    vocabulary, llr = _select_toxic_features(examples, max_features)

    def encode_bags(texts: TextBatch) -> pa.Array:
        sentences, bags = _build_sentence_bags(texts, vocabulary)
        offsets = np.searchsorted(bags.sentence, sentences.offsets)
        local_sentence_idx = bags.sentence - np.repeat(
            sentences.offsets[:-1], np.diff(offsets)
        )
        list_columns = {
            "sentence": list_array(offsets, local_sentence_idx),
            "cue": list_array(offsets, bags.cue),
        }
        return struct_array(size=bags.sizes, **list_columns)

    bag_col = map_texts(
        encode_bags, "text", "size bigint, sentence array<bigint>, cue array<bigint>"
    )
    table = (
        examples.withColumn("bag", bag_col)
        .select("draw", "label", "bag.*")
        .toArrow()
        .sort_by("draw")
    )
    sizes, sentence_idx, feature_idx = (
        table[name].combine_chunks() for name in ("size", "sentence", "cue")
    )
    bag_starts = np.repeat(
        lengths_to_offsets(sizes.to_numpy())[:-1],
        sentence_idx.value_lengths().to_numpy(),
    )
    bags = SentenceBags(
        sizes.to_numpy(),
        sentence_idx.flatten().to_numpy() + bag_starts,
        feature_idx.flatten().to_numpy(),
    )
    feature_penalties = l1_penalty * np.exp(
        np.minimum(_STRONG_EVIDENCE_LLR - llr, 0) / 2
    )
    return _maximise_likelihood(
        bags, table["label"].to_numpy(), vocabulary, feature_penalties
    )


def predict_toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = THRESHOLD
) -> Column:
    """Return a struct column with the text's ``score`` and, if that reaches ``threshold``, its flagged ``sentences``.

    A sentence is flagged if it scores at least ``threshold`` times the text's highest sentence score. Each has its
    ``score`` and the byte offsets of the ``start`` of its first word and the ``end`` of its last.
    """
    return map_texts(lambda texts: model.judge(texts, threshold), text, _RESULT_SCHEMA)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and flagged ``sentences`` for each row, including duplicate rows and null ids."""
    scored_docs = spread(docs).select(
        "doc_id", predict_toxicity("text", model, threshold).alias("verdict")
    )
    return scored_docs.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return spread(docs).filter(
        predict_toxicity("text", model, threshold)["score"] < threshold
    )


def _lowercase_texts(texts: TextBatch) -> TextBatch:
    """Lowercase ASCII and two-byte UTF-8 characters where doing so preserves byte offsets."""
    data = texts.ascii_lower().data
    lead_byte_idx = np.flatnonzero(data[:-1] >> 5 == 0b110)
    byte_pairs = _TWO_BYTE_LOWERCASE_TABLE[
        data[lead_byte_idx].astype(np.uint16) << 8 | data[lead_byte_idx + 1]
    ]
    data[lead_byte_idx], data[lead_byte_idx + 1] = byte_pairs >> 8, byte_pairs & 0xFF
    return TextBatch(data, texts.offsets)


def _extract_features(texts: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the index of the source word for each."""
    texts = _lowercase_texts(texts)
    prefixes = texts.octets()[words.starts]
    lengths = words.ends - words.starts
    hashes = [texts.hashes(words.starts, words.ends)]
    word_idx = [np.arange(len(lengths))]
    for stem_length in _STEM_BYTES:
        word_idx.append(np.flatnonzero(lengths > stem_length))
        hashes.append(
            (prefixes[word_idx[-1]] & PREFIX_MASKS[stem_length]) * GOLDEN_GAMMA
        )
    return np.concatenate(hashes), np.concatenate(word_idx)


def _build_sentence_bags(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[Spans, SentenceBags]:
    """Return the sentence spans of the texts and the vocabulary features in each, ordered by sentence."""
    data = texts.data
    words = texts.words(IS_LETTER_BYTE)
    sentence_breaks = np.flatnonzero(
        (data[:-1] == ord("\n"))
        | _IS_SENTENCE_END_BYTE.take(data[:-1]) & ~IS_WORD_BYTE.take(data[1:])
    )
    first_word_idx = np.union1d(
        np.searchsorted(words.starts, sentence_breaks), words.offsets
    )
    sentences = Spans(
        words.starts[first_word_idx[:-1]],
        words.ends[first_word_idx[1:] - 1],
        np.searchsorted(first_word_idx, words.offsets),
    )

    hashes, word_idx = _extract_features(texts, words)
    # Prefilter on the leading bits to rule out nearly all hashes before the binary search.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    candidate_idx = np.flatnonzero(
        prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
    )
    feature_idx = np.minimum(
        np.searchsorted(vocabulary, hashes[candidate_idx]), len(vocabulary) - 1
    )
    is_match = vocabulary[feature_idx] == hashes[candidate_idx]
    sentence_idx = (
        np.searchsorted(first_word_idx, word_idx[candidate_idx[is_match]], "right") - 1
    )
    occurrences = np.unique(sentence_idx * len(vocabulary) + feature_idx[is_match])
    return sentences, SentenceBags(
        np.diff(sentences.offsets), *np.divmod(occurrences, len(vocabulary))
    )


def _select_toxic_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features overrepresented in toxic documents, sorted by hash, and their log-likelihood ratios."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            labels = batch["label"].to_numpy().astype(np.int64)
            for rows in texts.slices(1 << 21):
                words = texts[rows].words(IS_LETTER_BYTE)
                hashes, word_idx = _extract_features(texts[rows], words)
                doc_idx = lengths_to_parent_indices(np.diff(words.offsets))[word_idx]
                pairs = pa.table(
                    {
                        "cue": hashes.view(np.int64),
                        "text": doc_idx,
                        "label": labels[rows][doc_idx],
                    }
                )
                pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                    []
                )
                counts = pairs.group_by("cue", use_threads=False).aggregate(
                    [("label", "sum"), ("label", "count")]
                )
                yield from counts.rename_columns(["cue", "toxic", "total"]).to_batches()

    num_toxic_docs, num_docs = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    base_rate = (num_toxic_docs + 0.5) / (num_docs + 1)
    counts = examples.select("label", "text").mapInArrow(
        count_documents, "cue bigint, toxic bigint, total bigint"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic, total = col("toxic"), col("total")
    llr = sum(
        zeroifnull(observed * log(observed / (total * expected_rate)))
        for observed, expected_rate in (
            (toxic, base_rate),
            (total - toxic, 1 - base_rate),
        )
    )
    candidates = counts.filter((toxic > 1) & (toxic > base_rate * total)).select(
        "cue", llr.alias("evidence")
    )
    top_features = (
        candidates.orderBy(desc("evidence"), "cue").limit(max_features).toArrow()
    )
    vocabulary = top_features["cue"].to_numpy().view(np.uint64)
    return (
        np.sort(vocabulary),
        top_features["evidence"].to_numpy()[np.argsort(vocabulary)],
    )


def _maximise_likelihood(
    bags: SentenceBags,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    feature_penalties: np.ndarray,
) -> ToxicityModel:
    """Fit the noisy-or model by projected gradient descent, constraining feature weights to be non-negative.

    A learnt leak term absorbs label noise, which would otherwise be attributed to harmless words.
    """
    matched_sentences, instance_idx = np.unique(bags.sentence, return_inverse=True)
    doc_idx = (
        np.searchsorted(lengths_to_offsets(bags.sizes), matched_sentences, "right") - 1
    )
    # Sentences without features all score the same, so collapse them into one weighted instance per document.
    instance_counts = np.concatenate(
        [
            np.ones(len(matched_sentences)),
            bags.sizes - np.bincount(doc_idx, minlength=len(labels)),
        ]
    )
    doc_idx = np.concatenate([doc_idx, np.arange(len(labels))])

    weights = np.zeros(len(vocabulary))
    bias = np.array([-8.0])
    log_leak = np.array([-5.0])
    rng = np.random.default_rng(0)
    optimiser = Adam(
        {"weights": weights, "bias": bias, "log_leak": log_leak}, rate=0.3, steps=_STEPS
    )
    for _ in range(_STEPS):
        masked_counts = instance_counts * (rng.random(len(doc_idx)) >= _DROPOUT)
        logits = bias + np.bincount(instance_idx, weights[bags.cue], len(doc_idx))
        hazards = np.exp(log_leak) + np.bincount(
            doc_idx, masked_counts * np.logaddexp(0, logits), len(labels)
        )
        hazard_grad = np.where(labels, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1.0)
        logit_grad = hazard_grad[doc_idx] * masked_counts * sigmoid(logits)
        gradients = {
            "weights": np.bincount(bags.cue, logit_grad[instance_idx], len(vocabulary))
            + feature_penalties
            + _DECAY * weights,
            "bias": logit_grad.sum(keepdims=True),
            "log_leak": hazard_grad.sum() * np.exp(log_leak),
        }
        optimiser.step(gradients)
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], float(bias[0]))
