"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages. Each passage is represented by byte, word-length and repetition features, then
encoded by a learned layer. Gated attention assigns a weight to each passage of a document, and a logistic unit
scores their weighted mean. All three parts are trained jointly from document labels.

Texts are never truncated: every byte belongs to a passage. A null or empty text is one empty passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shopsift.llm import arrays
from shopsift.llm.arrays import (
    histograms,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    hellinger_normalize,
)
from shopsift.llm.frames import spread
from shopsift.llm.texts import Spans, TextBatch, map_texts
from shopsift.llm.training import (
    Adam,
    SampleLimits,
    binary_labels,
    sample_labelled_documents,
    minibatches,
    sigmoid,
)

THRESHOLD = 0.3
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=8_000, text_bytes=32 << 20)
PASSAGE_BYTES = 1024

_LENGTH_BINS = 20
NUM_FEATURES = 256 + _LENGTH_BINS + 5
_ENCODED, _GATES = 32, 16
_STEPS, _BATCH_DOCUMENTS, _DECAY = 1200, 64, 1e-3
_RESULT_SCHEMA = "score double, n_passages bigint, focus struct<start bigint, end bigint, attention double>"


class Activations(NamedTuple):
    """Outputs of the forward pass. The first four fields are per passage, the rest per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """The network's ``weights``, and the ``centre`` and ``scale`` that standardise its input."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass on bags of the given sizes."""
        weights = self.weights
        bag_ids = lengths_to_parent_indices(bag_sizes)
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(
            (features - self.centre) / self.scale @ weights["encoder"]
            + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self.weights
        bag_ids = lengths_to_parent_indices(bag_sizes)
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
        d_attention_logits = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(
            axis=1
        )
        d_product = np.outer(d_attention_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": ((features - self.centre) / self.scale).T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attention_logits,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def judge(self, texts: TextBatch) -> pa.Array:
        """Return each text's score, passage count and highest-attention passage."""
        passages, features = extract_passage_features(texts)
        bag_sizes = np.diff(passages.offsets)
        activations = self.forward(features, bag_sizes)
        top_indices = np.lexsort(
            (-activations.attention.round(9), lengths_to_parent_indices(bag_sizes))
        )[passages.offsets[:-1]]
        start = passages.starts[top_indices] - texts.offsets[:-1]
        end = passages.ends[top_indices] - texts.offsets[:-1]
        focus = arrays.struct_array(
            start=start, end=end, attention=activations.attention[top_indices].round(9)
        )
        # Round away floating-point differences in the matrix products, which depend on the batch shape.
        return arrays.struct_array(
            score=activations.scores.round(9), n_passages=bag_sizes, focus=focus
        )


def extract_passage_features(texts: TextBatch) -> tuple[Spans, np.ndarray]:
    """Split each text into equal passages of at most ``PASSAGE_BYTES``, with ``NUM_FEATURES`` features per passage."""
    counts = np.maximum(-(-texts.sizes // PASSAGE_BYTES), 1)
    text_ids = lengths_to_parent_indices(counts)
    num_passages = counts.sum()
    offsets = np.append(
        texts.offsets[text_ids]
        + concat_ranges(0, counts) * texts.sizes[text_ids] // counts[text_ids],
        len(texts.data),
    )
    words = texts.words()
    word_counts = np.diff(np.searchsorted(words.starts, offsets))
    passage_ids = lengths_to_parent_indices(word_counts)
    hashes = texts.hashes(words.starts, words.ends)

    def compute_repetition_ratio(
        ngrams: np.ndarray, ngram_passage_ids: np.ndarray, scopes: np.ndarray
    ) -> np.ndarray:
        """Return each passage's repeated n-grams per word. An n-gram seen k times in its scope counts as 1 - 1/k."""
        _, inverse, frequencies = np.unique(
            ngrams + mix64(scopes.view(np.uint64)),
            return_inverse=True,
            return_counts=True,
        )
        return np.bincount(
            ngram_passage_ids, 1 - 1 / frequencies[inverse], num_passages
        ) / np.maximum(word_counts, 1)

    trigram_starts = np.flatnonzero(
        text_ids[passage_ids[:-2]] == text_ids[passage_ids[2:]]
    )
    trigrams = (
        mix64(mix64(hashes[trigram_starts]) + hashes[trigram_starts + 1])
        + hashes[trigram_starts + 2]
    )
    length_bins = np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1
    columns = [
        hellinger_normalize(
            histograms(
                lengths_to_parent_indices(np.diff(offsets)),
                texts.data,
                (num_passages, 256),
            )
        ),
        hellinger_normalize(
            histograms(passage_ids, length_bins, (num_passages, _LENGTH_BINS))
        ),
        compute_repetition_ratio(hashes, passage_ids, passage_ids),
        compute_repetition_ratio(
            trigrams, passage_ids[trigram_starts], passage_ids[trigram_starts]
        ),
        compute_repetition_ratio(
            trigrams, passage_ids[trigram_starts], text_ids[passage_ids[trigram_starts]]
        ),
        np.log1p(word_counts),
        np.log1p(np.diff(words.offsets))[text_ids],
    ]
    return Spans(
        offsets[:-1], offsets[1:], lengths_to_offsets(counts)
    ), np.column_stack(columns).astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> QualityModel:
    """Train on the documents labelled in ``labels`` (``doc_id`` and ``label_col``), sampled up to ``sample_limits``.

    Null labels are ignored, and conflicting labels resolve to positive. With no training data, every text scores 0.5.
    """

    def extract_flat_features(texts: TextBatch) -> pa.Array:
        passages, features = extract_passage_features(texts)
        return list_array(passages.offsets * NUM_FEATURES, features.ravel())

    examples = sample_labelled_documents(
        docs, binary_labels(labels, label_col), sample_limits
    )
    bag_col = map_texts(extract_flat_features, "text", "array<float>").alias("bag")
    table = examples.select("draw", "label", bag_col).toArrow().sort_by("draw")
    bags = table["bag"].combine_chunks()
    targets = table["label"].to_numpy()
    features = bags.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    bag_sizes = bags.value_lengths().to_numpy() // NUM_FEATURES

    model = init_quality_model(features)
    bag_offsets = lengths_to_offsets(bag_sizes)
    optimiser = Adam(model.weights, rate=0.01, steps=_STEPS)
    for batch in minibatches(len(bag_sizes), _BATCH_DOCUMENTS, _STEPS):
        gradients = model.gradients(
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
            targets[batch],
        )
        optimiser.step(
            {
                name: gradient + _DECAY * model.weights[name]
                for name, gradient in gradients.items()
            }
        )
    return model


def init_quality_model(features: np.ndarray) -> QualityModel:
    """Initialise a model with seeded random weights and standardisation statistics computed from ``features``."""
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (NUM_FEATURES, _ENCODED),
        "content": (_ENCODED, _GATES),
        "gate": (_ENCODED, _GATES),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    sizes = {
        "encoder_bias": _ENCODED,
        "attention": _GATES,
        "output": _ENCODED,
        "output_bias": 1,
    }
    weights |= {name: np.zeros(size) for name, size in sizes.items()}
    features = features if len(features) else np.zeros((1, NUM_FEATURES))
    # Smooth the standard deviation to avoid amplifying bytes that are rare in the sample.
    return QualityModel(features.mean(axis=0), features.std(axis=0) + 0.1, weights)


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return a struct column with the text's ``score`` (0 to 1), ``n_passages`` and ``focus``.

    ``focus`` is the passage with the highest ``attention`` (the first on ties), as ``start`` and ``end`` byte offsets.
    """
    return map_texts(model.judge, text, _RESULT_SCHEMA)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_quality`` fields for each row, including duplicates and null ids."""
    return (
        spread(docs)
        .select("doc_id", predict_quality("text", model).alias("verdict"))
        .select("doc_id", "verdict.*")
    )
