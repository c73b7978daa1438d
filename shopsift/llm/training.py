"""Shared classifier utilities: fold assignment, size-limited sampling, an optimiser, and model persistence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from shopsift.operators.groups import lookup
from shopsift.sources import files
from shopsift.sources.scratch import materialize

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes of a training sample."""

    documents: int
    text_bytes: int


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label``: 1 if ``label_col`` is true or positive, null if it is null, otherwise 0."""
    return labels.select(
        "doc_id", (col(label_col).cast("double") > 0).cast("int").alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> DataFrame:
    """Return a deterministic sample of untruncated documents within ``limits``: ``draw``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Documents are deduplicated by id
    and then by text, keeping the maximum label and text. ``balanced`` samples roughly the same number of documents
    per label, where enough are available. Sorting by ``draw`` shuffles the sample.
    """
    labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    if balanced:
        labels = lookup(labels, labels.groupBy("label").count(), "label")
    else:
        labels = labels.withColumn("count", lit(labels.count()))
    # ``draw`` approximates a document's rank within its group, so filtering on it leaves few rows to sort.
    ranked = labels.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("count")
    )
    selected = (
        ranked.filter(col("draw") < 2 * limits.documents)
        .orderBy("draw", "doc_id")
        .limit(limits.documents)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(selected.select("doc_id", "draw", "label")), "doc_id"
    )
    texts = texts.groupBy("doc_id", "draw", "label").agg(F.max("text").alias("text"))
    sample = materialize(
        texts.groupBy("text").agg(
            F.min("draw").alias("draw"), F.max("label").alias("label")
        )
    )

    remaining_bytes = limits.text_bytes
    excluded_draws = []
    for draw, size in sorted(
        sample.select("draw", zeroifnull(octet_length("text"))).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_draws.append(draw)
    if excluded_draws:
        excluded = docs.sparkSession.createDataFrame(pa.table({"draw": excluded_draws}))
        sample = sample.join(broadcast(excluded), "draw", "left_anti")
    return sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a fitted classifier to a new JSON file."""

    def encode_array(array: np.ndarray) -> dict:
        return {"dtype": array.dtype.name, "values": array.tolist()}

    files.publish_text(spark, path, json.dumps(asdict(model), default=encode_array))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a classifier of type ``model_class`` written by :func:`save_model`."""

    def decode_array(fields: dict) -> dict | np.ndarray:
        return (
            np.array(fields["values"], fields["dtype"]) if "dtype" in fields else fields
        )

    return model_class(
        **json.loads(files.read_text(spark, path), object_hook=decode_array)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minibatches(num_examples: int, batch_size: int, steps: int) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of example indices, reshuffling each epoch with a seeded generator."""
    rng = np.random.default_rng(0)
    pending = np.empty(0, np.int64)
    for _ in range(steps if num_examples else 0):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(num_examples)])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


class Adam:
    """Adam optimiser with linear learning rate decay to zero. Updates ``weights`` in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one gradient update to the weights."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
