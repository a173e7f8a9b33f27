"""Standardisation and principal component analysis (PCA) of patient features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from stayrisk.functions.numeric import safe_divide
from stayrisk.functions.sql import (
    with_expressions,
    double_array,
    literal,
    aggregate_by,
    total,
)


@dataclass(frozen=True)
class Standardizer:
    """Fills nulls with 0, then centres each column and divides by its population standard deviation (1 if constant)."""

    coordinates: list[str]
    covariance: np.ndarray
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        value_exprs = [f"coalesce(double({name}), 0D)" for name in columns]
        pairs = combinations_with_replacement(value_exprs, 2)
        row_count, means, covariances = aggregate_by(
            df,
            [],
            {
                "rows": "count(*)",
                "means": double_array(f"coalesce(avg({x}), 0)" for x in value_exprs),
                "covariances": double_array(
                    f"coalesce(covar_pop({x}, {y}), 0)" for x, y in pairs
                ),
            },
        ).first()

        covariance = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        stddevs = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1))
        scaled_exprs = [
            f"(({expr} - {literal(mean)}) / {literal(stddev)})"
            for expr, mean, stddev in zip(value_exprs, means, stddevs, strict=True)
        ]
        return cls(scaled_exprs, covariance / np.outer(stddevs, stddevs), row_count)

    def dot(self, direction: np.ndarray) -> str:
        """Return a SQL expression for the dot product of a row's standardised features with ``direction``."""
        return total(
            [
                f"{literal(weight)} * {x}"
                for weight, x in zip(direction, self.coordinates, strict=True)
            ]
        )


def with_principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add each principal component as ``pc<i>`` and its explained variance ratio as ``explained_<i>``.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    standardizer = Standardizer.fit(df, columns)
    eigenvalues, eigenvectors = np.linalg.eigh(standardizer.covariance)
    projections, variance_ratios = {}, {}
    for i in range(1, num_components + 1):
        component = eigenvectors[:, -i]
        projections[f"pc{i}"] = standardizer.dot(
            component * np.sign(component[np.abs(component).argmax()])
        )
        variance_ratios[f"explained_{i}"] = safe_divide(
            literal(eigenvalues[-i]), literal(eigenvalues.sum())
        )
    return with_expressions(df, projections | variance_ratios)
