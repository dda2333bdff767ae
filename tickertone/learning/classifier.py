"""Logistic regression on hashed terms, shared by the tone and relevance models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from tickertone.scratch import materialize_with_metrics
from tickertone.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


@dataclass(frozen=True)
class TermClassifier:
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_classes: int,
        l2_penalty: float,
        num_features: int = 1 << 17,
        most_steps: int = 500,
    ) -> TermClassifier:
        """Train on rows of ``terms`` and a ``label`` in ``[0, num_classes)``, with a fixed ``l2_penalty``.

        Terms are hashed into ``num_features`` features regardless of the row count. Training runs until the loss
        converges; a warning is logged if it has not converged within ``most_steps`` iterations.

        One example with no terms is added per class. This smooths the class priors and allows training
        when some classes are missing from the data.
        """
        smoothing_rows = examples.sparkSession.range(
            num_classes, numPartitions=1
        ).select(array().cast("array<string>"), "id")
        train_df, metrics = materialize_with_metrics(
            examples.select("terms", "label").union(smoothing_rows), count=count("*")
        )
        reg_param = l2_penalty / metrics["count"]
        estimator = LogisticRegression(
            maxIter=most_steps, regParam=reg_param, standardization=False, tol=1e-3
        )
        model = estimator.fit(_hash_features(train_df, num_features))
        if model.summary.totalIterations >= most_steps:
            logger.warning(
                "The classifier had not converged after %d steps", most_steps
            )
        return cls(model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model to ``path``, replacing any previous version."""
        with VersionedFolder(spark, path).publishing() as draft:
            self.model.save(draft.path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermClassifier:
        return cls(
            LogisticRegressionModel.load(VersionedFolder(spark, path).require().path)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``chances``, an array of class probabilities."""
        predictions = self.model.transform(_hash_features(df, self.model.numFeatures))
        return predictions.select(
            *df.drop("terms").columns, vector_to_array("probability").alias("chances")
        )
