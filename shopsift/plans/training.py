"""Training jobs: fit on the train fold, save and reload the model, score all rows and report metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from shopsift.models.prices import PriceModel, compute_median_errors
from shopsift.models.voting import VotingClassifier, accuracy_by_label
from shopsift.sources.scratch import materialize
from shopsift.sources.store import Replace, Store

log = logging.getLogger(__name__)

# Table of per-label test accuracy, stored alongside the classifier.
ACCURACY_TABLE = "accuracy_by_label"


def _filter_train_fold(examples: DataFrame) -> DataFrame:
    return examples.filter(col("fold") == "train")


def train_classifier(examples: DataFrame, model_path: str) -> DataFrame:
    """Train a classifier, save it with its ``ACCURACY_TABLE`` and return all examples with a ``predicted`` label."""
    examples = materialize(examples)
    VotingClassifier.fit(_filter_train_fold(examples)).save(model_path)
    predictions = materialize(
        VotingClassifier.load(examples.sparkSession, model_path).predict(examples)
    )
    store = Store(examples.sparkSession, model_path)
    store.commit({ACCURACY_TABLE: Replace(accuracy_by_label(predictions))})
    for score in (
        store.read(ACCURACY_TABLE).orderBy(desc("rows"), "label").toLocalIterator()
    ):
        log.info(
            "accuracy on %s: %.3f of %d test rows",
            score.label or "all labels",
            score.accuracy,
            score.rows,
        )
    return predictions


def train_price_model(examples: DataFrame, model_path: str) -> DataFrame:
    """Train and save a price model, and return all examples with an ``estimate`` (null if the train fold is empty)."""
    examples = materialize(examples)
    if _filter_train_fold(examples).isEmpty():
        log.warning("no product has a price to learn from")
        return examples.drop("features").withColumn(
            "estimate", lit(None).cast("double")
        )
    PriceModel.fit(_filter_train_fold(examples)).save(model_path)
    estimates = materialize(PriceModel.load(model_path).estimate(examples))
    log.info(
        "median log error on the test rows: %s",
        compute_median_errors(estimates).first().asDict(),
    )
    return estimates
