"""Logistic regression and evaluation metrics shared by the binary classification models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.scratch import spooled

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Classifier:
    """A binary classifier stored at ``path``. Features are named numeric expressions; nulls become 0."""

    path: str
    features: Mapping[str, Column]

    def train(self, df: DataFrame, label: Column) -> None:
        """Fit the model and save it to ``path``.

        One all-zero example per class is added for smoothing, so the model is still defined when
        the training data is empty or contains only one class.
        """
        smoothing_rows = df.sparkSession.range(2, numPartitions=1).select(
            array_to_vector(F.lit([0.0] * len(self.features))),
            F.col("id").cast("double"),
        )
        examples = df.select(
            self._vector().alias("features"), label.cast("double").alias("label")
        )
        with spooled(examples.union(smoothing_rows)) as training_data:
            LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5).fit(
                training_data
            ).save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the saved model's positive-class probability."""
        model = LogisticRegressionModel.load(self.path)
        scored = model.transform(df.withColumn("features", self._vector()))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def _vector(self) -> Column:
        values = (
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in self.features.values()
        )
        return array_to_vector(F.array(*values))


@dataclass(frozen=True)
class EvaluationMetrics:
    """Binary classification metrics. A metric is None when it is undefined for the data."""

    rows: int
    share_true: float | None
    mean_score: float | None
    area_under_roc: float | None


def quality(scored: DataFrame, label_col: str) -> EvaluationMetrics:
    """Evaluate ``score`` against a boolean label column using a 10,000-bin score histogram."""
    bins = sorted(
        scored.groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum("score"))
        .collect()
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_negatives, bin_score_sum in bins:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        score_sum = score_sum + bin_score_sum
    row_count = positives + negatives
    return EvaluationMetrics(
        rows=row_count,
        share_true=positives / row_count if row_count else None,
        mean_score=score_sum / row_count if row_count else None,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    )
