"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. One logistic classifier per bit is trained on hashed n-grams
of one to four bytes to separate the +1 languages from the -1 languages. Loss-weighted decoding (Escalera, Pujol and
Radeva, 2008) then selects the codeword with the lowest loss, weighting each bit by its classifier's accuracy on
that language. The large Hamming distance between codewords tolerates some bit errors.

Text that is null or has no letters is labeled ``und`` with score 0, as is all text if the model learned no languages.
Texts are never truncated. Ties between languages are broken alphabetically.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lower,
    posexplode,
    split,
    when,
    zeroifnull,
)

from shopsift.llm.arrays import (
    histograms,
    list_array,
    lengths_to_parent_indices,
    concat_ranges,
    hellinger_normalize,
    struct_array,
)
from shopsift.llm.frames import spread
from shopsift.llm.texts import WHITESPACE_PATTERN, TextBatch, map_texts
from shopsift.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    minibatches,
    sigmoid,
)

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=4_000, text_bytes=12 << 20)

_LETTER_PATTERN = r"\p{L}"
_BIN_BITS = 14
_NUM_BINS = 1 << _BIN_BITS
_ROWS, _STEPS, _DECAY = 64, 600, 1e-6
_EXCERPT_WORDS = (2, 8)
_RESULT_SCHEMA = "lang string, score double, runner_up string, margin double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codes`` and ``trust`` (the decoding weights) have shape (languages, bits); ``weights`` has shape (n-gram bins, bits).
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities using the weighted logistic loss of each codeword."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        # Two codewords differ in about half their bits, so doubling the mean loss puts it on a log-odds scale.
        probs = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return probs / probs.sum(axis=1, keepdims=True)

    def judge(self, texts: TextBatch) -> pa.Array:
        """Predict each text's top two languages, with the top probability and its margin over the runner-up."""
        # Round away floating-point differences in the matrix products that depend on the batch shape.
        probs = np.pad(
            self.decode(ngram_profiles(texts) @ self.weights).round(9), ((0, 0), (0, 1))
        )
        best, runner_up = np.argsort(-probs, axis=1, kind="stable")[:, :2].T
        labels = pa.array([*self.languages, None], pa.string())
        rows = np.arange(len(texts))
        score = probs[rows, best]
        margin = probs[rows, best] - probs[rows, runner_up]
        return struct_array(
            lang=labels.take(best),
            score=score,
            runner_up=labels.take(runner_up),
            margin=margin,
        )


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class, such that any two differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for up to six classes, and Hadamard matrix rows otherwise.
    """
    classes = np.arange(num_classes)[:, None]
    if num_classes <= 6:
        return 1.0 - 2 * (np.arange(1, max(2, 1 << num_classes - 1)) >> classes & 1)
    return 1.0 - 2 * (
        np.bitwise_count(classes & np.arange(1, 1 << (num_classes - 1).bit_length()))
        & 1
    )


def ngram_profiles(texts: TextBatch) -> np.ndarray:
    """Return a unit-norm feature vector of hashed n-gram frequencies for each text."""
    counts = np.zeros((len(texts), _NUM_BINS), np.float32)
    for _, valid_range, segment in texts.stretches(after=3):
        windows = segment.octets()[:-1].astype(np.uint32)
        # Zero-pad each text's trailing n-grams so they do not include bytes from the next text.
        for remaining in (1, 2, 3):
            windows[segment.offsets[1:][segment.sizes >= remaining] - remaining] &= (
                1 << 8 * remaining
            ) - 1
        hashes = np.stack(
            [
                (windows[valid_range] & (1 << 8 * size) - 1) * np.uint32(0x9E3779B1)
                for size in (1, 2, 3, 4)
            ]
        )
        counts += histograms(
            lengths_to_parent_indices(segment.sizes)[valid_range],
            hashes >> 32 - _BIN_BITS,
            counts.shape,
        )
    return hellinger_normalize(counts)


def fit_language_model(
    docs: DataFrame, sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a roughly class-balanced sample within ``sample_limits``.

    Rows with no ID, no language or no letters in their text are ignored.
    """
    valid_df = docs.filter(col("text").rlike(_LETTER_PATTERN))
    labels_df = valid_df.select("doc_id", col("lang").cast("string").alias("label"))
    table = _build_ngram_profiles(
        sample_labelled_documents(valid_df, labels_df, sample_limits, balanced=True)
    ).toArrow()
    order = np.lexsort((table["part"].to_numpy(), table["draw"].to_numpy()))
    languages, label_ids = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    bins, values = (table[name].combine_chunks() for name in ("bins", "values"))
    offsets, bins, values = (
        bins.offsets.to_numpy(),
        bins.values.to_numpy(),
        values.values.to_numpy(),
    )

    def get_dense_features(rows: np.ndarray) -> np.ndarray:
        sizes = offsets[rows + 1] - offsets[rows]
        dense = np.zeros((len(rows), _NUM_BINS), np.float32)
        value_indices = concat_ranges(offsets[rows], sizes)
        dense[lengths_to_parent_indices(sizes), bins[value_indices]] = values[
            value_indices
        ]
        return dense

    codes = build_codewords(max(len(languages), 1)).astype(np.float32)
    weights = np.zeros((_NUM_BINS, codes.shape[1]), np.float32)
    optimizer = Adam({"weights": weights}, rate=0.1, steps=_STEPS)
    for batch in minibatches(len(order), _ROWS, _STEPS):
        features = get_dense_features(order[batch])
        targets = codes[label_ids[order[batch]]]
        margin_grad = -targets * sigmoid(-targets * (features @ weights)) / len(batch)
        optimizer.step({"weights": features.T @ margin_grad + _DECAY * weights})

    correct_counts = np.ones(codes.shape)
    for rows in np.array_split(order, len(order) // _ROWS + 1):
        np.add.at(
            correct_counts,
            label_ids[rows],
            codes[label_ids[rows]] * (get_dense_features(rows) @ weights) > 0,
        )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.tolist() or [UNDETERMINED],
        codes,
        weights.astype(np.float64),
        decoding_weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` for each document.

    A prediction is ambiguous if its margin over the runner-up is below ``min_margin``. Every row gets a prediction,
    including duplicates and rows with null IDs, based only on ``text``.
    """
    is_classifiable = col("text").rlike(_LETTER_PATTERN) & lit(
        model.languages != [UNDETERMINED]
    )
    prediction = map_texts(
        model.judge, _lowercase_and_pad(col("text")), _RESULT_SCHEMA, max_rows=_ROWS
    )
    predictions_df = spread(docs).select(
        "doc_id", is_classifiable.alias("knowable"), prediction.alias("verdict")
    )
    return predictions_df.select(
        "doc_id", when(col("knowable"), col("verdict")).alias("verdict")
    ).select(
        "doc_id",
        coalesce("verdict.lang", lit(UNDETERMINED)).alias("lang_pred"),
        zeroifnull("verdict.score").alias("score"),
        "verdict.runner_up",
        (zeroifnull("verdict.margin") < min_margin).alias("ambiguous"),
    )


def _lowercase_and_pad(text: Column) -> Column:
    """Lowercase the text and pad it with spaces so the first and last words also get word-boundary n-grams."""
    return concat(lit(" "), lower(text), lit(" "))


def _build_ngram_profiles(examples_df: DataFrame) -> DataFrame:
    """Build sparse n-gram profiles for each full text and for excerpts from its middle that simulate short texts."""

    def compute_sparse_profiles(texts: TextBatch) -> pa.Array:
        dense = ngram_profiles(texts)
        rows, bins = np.nonzero(dense)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values = list_array(offsets, dense[rows, bins])
        return struct_array(
            bins=list_array(offsets, bins.astype(np.int16)), values=values
        )

    midpoint = floor(F.size("words") / 2) + 1
    excerpts = [
        array_join(F.slice("words", midpoint.cast("int"), lit(size)), " ")
        for size in _EXCERPT_WORDS
    ]
    parts_df = examples_df.withColumn("words", split("text", WHITESPACE_PATTERN))
    parts_df = parts_df.select(
        "draw", "label", posexplode(array(col("text"), *excerpts)).alias("part", "text")
    )
    profile_schema = "bins array<smallint>, values array<float>"
    profile = map_texts(
        compute_sparse_profiles,
        _lowercase_and_pad(col("text")),
        profile_schema,
        max_rows=_ROWS,
    )
    parts_df = parts_df.filter(col("text").rlike(_LETTER_PATTERN)).withColumn(
        "profile", profile
    )
    return parts_df.select("draw", "part", "label", "profile.*")
