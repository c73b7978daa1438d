"""A classifier whose model is a table, so neither the features nor the labels have to fit on one machine.

A feature votes for a label if its rate among that label's examples exceeds a third of the sum of its rates
across all labels. A feature therefore has at most two votes, features common to all labels have none,
and frequent labels do not dominate rare ones. Training takes two aggregations, and prediction takes one join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    explode_outer,
    struct,
    when,
)

from shopsift.operators.groups import lookup
from shopsift.sources.scratch import materialize
from shopsift.sources.store import Replace, Store

MIN_SHARE = 1 / 3
TEST_SPLIT_MODULUS = 5

# Weights are scaled to integers so that sums and ties do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def assign_fold(key: str, has_label: Column) -> Column:
    """Assign labelled rows to 'test' if ``TEST_SPLIT_MODULUS`` divides the key, else 'train'; others are 'unlabelled'."""
    is_held_out = col(key) % TEST_SPLIT_MODULUS == 0
    return (
        when(has_label & is_held_out, "test")
        .when(has_label, "train")
        .otherwise("unlabelled")
    )


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return the number of test ``rows`` and their ``accuracy`` per label, plus an overall row with a null label."""
    is_correct = equal_null("label", "predicted").cast("int")
    test_df = predictions.filter(col("fold") == "test").select(
        "label", is_correct.alias("is_right")
    )
    return test_df.rollup("label").agg(
        count("*").alias("rows"), avg("is_right").alias("accuracy")
    )


@dataclass(frozen=True)
class VotingClassifier:
    """A model of two tables: ``labels`` (``label``, ``examples``) and ``votes`` (``feature``, ``label``, ``weight``)."""

    labels: DataFrame
    votes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> VotingClassifier:
        """Train on rows with a ``label`` and an array of distinct ``features``."""
        labels = train_df.groupBy("label").agg(count("*").alias("examples"))
        feature_counts = (
            train_df.select("label", explode("features").alias("feature"))
            .groupBy("feature", "label")
            .count()
        )
        rates = materialize(
            lookup(feature_counts, labels, "label").withColumn(
                "rate", col("count") / (col("examples") + 1)
            )
        )
        totals = rates.groupBy("feature").agg(F.sum("rate").alias("all_rates"))
        share = col("rate") / col("all_rates")
        shrinkage = col("count") / (col("count") + 1)
        weight = (
            (F.pow(share * shrinkage, 2) * _WEIGHT_SCALE).cast("bigint").alias("weight")
        )
        return cls(
            labels,
            lookup(rates, totals, "feature")
            .filter(share > MIN_SHARE)
            .select("feature", "label", weight),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> VotingClassifier:
        """Load the latest model saved at ``location``."""
        store = Store(spark, location)
        return cls(store.read("labels"), store.read("votes"))

    def save(self, location: str) -> None:
        """Save the model to ``location``, replacing any existing one."""
        Store(self.votes.sparkSession, location).commit(
            {"labels": Replace(self.labels), "votes": Replace(self.votes)}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``predicted`` label, falling back to the majority class if no feature votes.

        The remaining columns must uniquely identify each row.
        """
        key_cols = [name for name in df.columns if name != "features"]
        features = df.select(*key_cols, explode_outer("features").alias("feature"))
        feature_votes = lookup(
            features,
            self.votes.withColumnRenamed("label", "candidate"),
            "feature",
            "left",
        )
        scores = feature_votes.groupBy(*key_cols, "candidate").agg(
            F.sum("weight").alias("weight")
        )
        majority_label = self.labels.agg(
            F.max(struct("examples", "label"))["label"]
        ).scalar()
        predictions = scores.groupBy(*key_cols).agg(
            F.max(struct("weight", "candidate"))["candidate"].alias("predicted")
        )
        return predictions.withColumn(
            "predicted", coalesce("predicted", majority_label)
        )
