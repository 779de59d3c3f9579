"""Train, persist and apply a binary classifier."""

import logging
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numbers import is_finite
from tidewatch.sinks.tables import VersionedOutput

FEATURES_COL = "features"

_log = logging.getLogger(__name__)


def assemble_features(features: Iterable[Column]) -> Column:
    """Combine numeric and boolean features into an array for ``train_and_score``. Null or non-finite values become 0."""
    values = F.array(*(feature.cast("double") for feature in features))
    return F.transform(
        values, lambda value: F.when(is_finite(value), value).otherwise(0.0)
    ).alias(FEATURES_COL)


def train_and_score(
    df: DataFrame, label: Column, model_store: VersionedOutput, retrain: bool = True
) -> DataFrame:
    """Replace the features column with ``score``, the predicted probability that ``label`` is true.

    Trains a logistic regression on rows with a non-null ``label`` and publishes it as the current version in
    ``model_store``. If ``retrain`` is false, the saved model is loaded instead. Training requires both
    classes; if either is missing, every row is scored with the Laplace-smoothed positive rate.
    """
    vector_df = df.withColumn(FEATURES_COL, array_to_vector(FEATURES_COL))
    if retrain:
        train_df = vector_df.select(
            FEATURES_COL, label.cast("int").alias("label")
        ).filter(F.col("label").isNotNull())
        label_counts = dict(train_df.groupBy("label").count().collect())
        if len(label_counts) < 2:
            _log.warning(
                "No model was saved in %s: the labels don't include both answers.",
                model_store.folder.path,
            )
            positive_rate = (label_counts.get(1, 0) + 1) / (
                sum(label_counts.values()) + 2
            )
            return df.drop(FEATURES_COL).withColumn("score", F.lit(positive_rate))
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-3).fit(train_df)
        model_store.publish(model.save)
    else:
        model = LogisticRegressionModel.load(model_store.current().path)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(vector_df).select(*df.drop(FEATURES_COL).columns, score)
