"""Price estimation using ridge regression of log price on hashed features."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, percentile_approx

# Fixes the number of coefficients, so the model always fits on one machine.
NUM_HASH_FEATURES = 1 << 16
# Regularization halves the weight of a feature seen in about this many examples, regardless of dataset size.
RIDGE_EXAMPLES = 10
MAX_ITERATIONS = 30

_MAX_LOG_PRICE = math.log(sys.float_info.max) - 1


def _clip_log_price(log_price: Column) -> Column:
    return greatest(least(log_price, lit(_MAX_LOG_PRICE)), lit(-_MAX_LOG_PRICE))


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="features",
        outputCol="_vector",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(df)


@dataclass(frozen=True)
class PriceModel:
    """Estimates prices from an array of text ``features``."""

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> PriceModel:
        """Train on rows with ``features`` and a positive ``price_regular``. Requires at least one row."""
        estimator = LinearRegression(
            featuresCol="_vector",
            labelCol="_log_price",
            predictionCol="_log_estimate",
            regParam=RIDGE_EXAMPLES / train_df.count(),
            standardization=False,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
        )
        return cls(
            estimator.fit(
                _hash_features(train_df).withColumn(
                    "_log_price", _clip_log_price(log("price_regular"))
                )
            )
        )

    @classmethod
    def load(cls, path: str) -> PriceModel:
        """Load the model saved at ``path``."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.regression.save(path)

    def estimate(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with a finite, positive ``estimate``."""
        predictions = self.regression.transform(_hash_features(df))
        passthrough_cols = [name for name in df.columns if name != "features"]
        return predictions.select(
            *passthrough_cols,
            exp(_clip_log_price(col("_log_estimate"))).alias("estimate"),
        )


def compute_median_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the ``model`` and a ``baseline`` on the test set.

    The baseline always predicts the median price of the training set. All medians are approximate.
    """
    median_price = (
        estimates.filter("fold = 'train'")
        .agg(percentile_approx("price_regular", 0.5))
        .scalar()
    )
    test_df = estimates.filter("fold = 'test'").withColumns(
        {"model": col("estimate"), "baseline": median_price}
    )
    errors = {
        name: F.abs(log(name) - log("price_regular")) for name in ("model", "baseline")
    }
    return test_df.agg(
        *[percentile_approx(error, 0.5).alias(name) for name, error in errors.items()]
    )
