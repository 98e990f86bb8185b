"""Closed-form ridge regression.

Spark computes the Gram matrix in one pass regardless of row count, and the resulting small linear
system is solved exactly. Gram matrices are additive across folds, so cross-validation needs no
extra pass. MLlib is not used, as it falls back to an iterative solver when a feature is constant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.errors import JobError


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Moments:
    """Per-group Gram matrices of the constant 1, the features and the label.

    Values are centred on their overall means (``centre``) to limit floating-point cancellation.
    """

    features: Sequence[str]
    centre: np.ndarray
    parts: dict[object, np.ndarray]

    def fit(self, penalty: float = 1.0, without: object = None) -> RidgeModel:
        """Minimise the squared errors plus ``penalty`` times the squared weights.

        The intercept is not penalised. The group with key ``without`` is held out.
        """
        train_grams = [
            gram for group_key, gram in self.parts.items() if group_key != without
        ]
        if not train_grams:
            raise JobError("there are no rows to fit the ridge model on")
        gram = sum(train_grams)
        count = gram[0, 0]
        means = gram[0, 1:] / gram[0, 0]
        scatter = gram[1:, 1:] - count * np.outer(means, means)
        penalty_matrix = penalty * np.eye(len(self.features))
        weights = np.linalg.solve(scatter[:-1, :-1] + penalty_matrix, scatter[:-1, -1])
        means = means + self.centre
        intercept = means[-1] - means[:-1] @ weights
        return RidgeModel(float(intercept), dict(zip(self.features, weights.tolist())))


def compute_moments(
    df: DataFrame, features: Sequence[str], label: str, by: str | None = None
) -> Moments:
    """Compute moments of null-free rows, optionally by a low-cardinality column such as fold."""
    columns = [*features, label]
    means = df.selectExpr(*[f"coalesce(avg({name}), 0D)" for name in columns]).first()
    centred = [F.lit(1.0), *[F.col(name) - mean for name, mean in zip(columns, means)]]
    terms = [term.alias(f"z{index}") for index, term in enumerate(centred)]
    upper_indices = np.triu_indices(len(terms))
    products = ", ".join(f"sum(z{i} * z{j})" for i, j in zip(*upper_indices))
    grouped = df.select((F.col(by) if by else F.lit(0)).alias("part"), *terms).groupBy(
        "part"
    )

    grams = {}
    for name, values in grouped.agg(F.expr(f"array({products})")).collect():
        grams[name] = np.zeros((len(terms), len(terms)))
        grams[name][upper_indices] = grams[name].T[upper_indices] = values
    return Moments(features, np.array(means), grams)


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> RidgeModel:
    """Fit a ridge model on all rows."""
    return compute_moments(df, features, label).fit(penalty)
