"""A logistic regression that predicts from a pair's comparison pattern whether both records are the same person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, expr, lit

from twinsift.learning.profiles import COMPARISONS
from twinsift.storage import materialize

# One-hot features, one per comparison and level. Missing values have no feature, so they add nothing to the log-odds.
_FEATURES = [
    (i, level)
    for i, conditions in enumerate(COMPARISONS.values())
    for level in range(1, len(conditions) + 1)
]


@dataclass(frozen=True)
class PairModel:
    """A trained match model that can be saved and later loaded for scoring."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, labelled_pairs: DataFrame) -> PairModel:
        """Fit on pairs with a ``pattern`` and a ``verdict``, excluding those marked ``held_out``.

        Identical examples are aggregated into one weighted row, so iteration cost doesn't grow with the label count.
        One all-zero example per class keeps the fit well defined when labels are scarce or all of one class.
        """
        examples = (
            labelled_pairs.filter(~col("held_out"))
            .groupBy("pattern", "verdict")
            .count()
        )
        pseudo_examples = labelled_pairs.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0), len(COMPARISONS)), col("id") == 1, lit(1)
        )
        features = expr(
            f"array({', '.join(f'double(pattern[{i}] = {level})' for i, level in _FEATURES)})"
        )
        # There are only about 40,000 possible patterns. Summing them in a fixed order makes the fit deterministic.
        ordered = (
            examples.union(pseudo_examples)
            .repartition(1)
            .sortWithinPartitions("pattern", "verdict", "count")
        )
        training = materialize(ordered).select(
            array_to_vector(features).alias("features"),
            col("verdict").cast("double").alias("label"),
            "count",
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=0.005, tol=0.01
        )
        return cls(regression.fit(training))

    @classmethod
    def load(cls, model_dir: str) -> PairModel:
        """Load the model that ``save`` wrote under ``model_dir``."""
        return cls(GeneralizedLinearRegressionModel.load(f"{model_dir}/pair_model"))

    def save(self, model_dir: str) -> None:
        """Save the model as ``pair_model`` under ``model_dir``, overwriting any existing model."""
        self.regression.write().overwrite().save(f"{model_dir}/pair_model")

    def match_probability(self) -> Column:
        """Return the match probability for a row's ``pattern`` as a SQL expression that needs no feature vectors."""
        weights = zip(
            _FEATURES, self.regression.coefficients.toArray().tolist(), strict=True
        )
        terms = (
            f"if(pattern[{i}] = {level}, {weight!r}D, 0D)"
            for (i, level), weight in weights
        )
        return expr(
            f"1 / (1 + exp(-({self.regression.intercept!r}D + {' + '.join(terms)})))"
        )
