"""Missing-value imputers. Each is fitted on training data, applies to any rows, and leaves non-null values unchanged."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import ENCOUNTER_ID
from stayrisk.functions.numeric import count_true
from stayrisk.functions.sql import (
    with_expressions,
    with_non_inlined_column,
    double_array,
    literal,
    aggregate_by,
    string_array,
)
from stayrisk.operators.matrices import as_matrix, as_vectors
from stayrisk.operators.neighbours import NeighbourIndex
from stayrisk.operators.ordering import first_per_key
from stayrisk.operators.profiling import unpivot_as_text
from stayrisk.operators.quantiles import distribution, quantiles
from stayrisk.runtime import RowLimitExceededError, materialise
from stayrisk.sources.folders import Folder

MAX_MOMENT_VALUES = 2**24
# Target recall of the approximate search: the fraction of donors that should be true nearest neighbours.
TRUE_DONORS = 0.95


class _JsonSerializable:
    def save(self, folder: Folder) -> None:
        folder.write_json("imputer", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**folder.read_json("imputer"))


def _compute_means(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return (
        aggregate_by(train, [], {name: f"avg({name})" for name in columns})
        .first()
        .asDict()
    )


def _split_by_missingness(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into incomplete and complete rows, so only rows with nulls go through shuffles or Python tasks."""
    counted_df = with_non_inlined_column(
        df, "_gaps", count_true(f"{name} IS NULL" for name in columns)
    )
    return counted_df.where("_gaps > 0").drop("_gaps"), counted_df.where(
        "_gaps = 0"
    ).drop("_gaps")


@dataclass(frozen=True)
class MedianImputer(_JsonSerializable):
    """Imputes with the exact training median. A column without training values stays null."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        medians = dict(
            quantiles(
                distribution(train, columns), {"median": Fraction(1, 2)}
            ).collect()
        )
        return cls({name: medians.get(name) for name in columns})

    def fill(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df,
            {
                name: f"coalesce(double({name}), {literal(value)})"
                for name, value in self.medians.items()
            },
        )


@dataclass(frozen=True)
class ModeImputer(_JsonSerializable):
    """Imputes string columns with the most frequent training value. Ties go to the smallest value."""

    modes: dict[str, str]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        counts = (
            unpivot_as_text(train, columns, "feature", "value")
            .dropna()
            .groupBy("feature", "value")
            .count()
        )
        return cls(
            dict(
                first_per_key(counts, ["feature"], [F.desc("count"), "value"])
                .drop("count")
                .collect()
            )
        )

    def fill(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df,
            {
                name: f"coalesce({name}, {literal(value)})"
                for name, value in self.modes.items()
            },
        )


@dataclass(frozen=True)
class KNNImputer:
    """Imputes with the mean of the nearest training rows that have the value, falling back to the training mean."""

    means: dict[str, float | None]
    donors: NeighbourIndex

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        k: int = 5,
        key: str = ENCOUNTER_ID,
    ) -> Self:
        points = train.selectExpr(f"{key} AS id", f"{double_array(columns)} AS vector")
        return cls(_compute_means(train, columns), NeighbourIndex(points, k))

    def filled_cells(self, df: DataFrame, key: str = ENCOUNTER_ID) -> DataFrame:
        """Return one row per null cell, with ``key``, ``feature``, ascending ``donor_ids`` and ``filled_value``."""
        columns = list(self.means)
        incomplete_df, _ = _split_by_missingness(df, columns)
        queries = materialise(
            incomplete_df.selectExpr(
                f"{key} AS id", f"{double_array(columns)} AS vector"
            )
        )
        null_cells = queries.selectExpr(
            "id", "posexplode(vector) AS (gap, value)"
        ).where("value IS NULL")
        donors = self.donors.approximate(queries, tolerance=1, coverage=TRUE_DONORS)
        donor_stats = aggregate_by(
            donors,
            ["id", "gap"],
            {
                "donor_ids": "sort_array(collect_list(point_id))",
                "donor_mean": "avg(value)",
            },
        )
        return null_cells.join(donor_stats, ["id", "gap"], "left").selectExpr(
            f"id AS {key}",
            f"{string_array(columns)}[gap] AS feature",
            "coalesce(donor_ids, array()) AS donor_ids",
            f"coalesce(donor_mean, {double_array(map(literal, self.means.values()))}[gap]) AS filled_value",
        )

    def fill(self, df: DataFrame) -> DataFrame:
        columns = list(self.means)
        incomplete_df, complete_df = _split_by_missingness(df, columns)
        incomplete_df = materialise(
            incomplete_df.withColumn("_row", F.monotonically_increasing_id())
        )
        fill_values = aggregate_by(
            self.filled_cells(incomplete_df, "_row"),
            ["_row"],
            {
                f"_{name}": f"max(filled_value) FILTER (WHERE feature = {literal(name)})"
                for name in columns
            },
        )
        imputed_df = with_expressions(
            incomplete_df.join(fill_values, "_row"),
            {name: f"coalesce({name}, _{name})" for name in columns},
        )
        return imputed_df.select(*df.columns).unionByName(complete_df)

    def save(self, folder: Folder) -> None:
        folder.write_json("imputer", {"means": self.means, "k": self.donors.k})
        folder.write_table("donors", self.donors.points)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        params = folder.read_json("imputer")
        return cls(
            params["means"], NeighbourIndex(folder.read_table("donors"), params["k"])
        )


@dataclass(frozen=True)
class ChainedImputer(_JsonSerializable):
    """Initialises missing values to the training mean, then iteratively predicts each column from the others.

    ``steps`` lists the regressions in order, each as the target column index and the weights of the
    centred columns followed by the intercept.
    """

    means: dict[str, float]
    steps: list[tuple[int, list[float]]]

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], n_iterations: int = 10
    ) -> Self:
        """Fit all regressions in two passes over the data, regardless of the number of iterations.

        Within a missingness pattern, each imputed value is the same linear function of the observed values, so
        the second moments of each pattern can be updated instead of the rows.
        """
        means = {
            name: mean
            for name, mean in _compute_means(train, sorted(columns)).items()
            if mean is not None
        }
        if not means:
            return cls({}, [])
        missing_mask, moments = _moments_by_pattern(train, means)
        steps = []
        for target in np.tile(
            np.argsort(moments[:, -1, -1] @ missing_mask, kind="stable"), n_iterations
        ).tolist():
            missing = missing_mask[:, target]
            weights = _fit_least_squares(moments[~missing].sum(axis=0), target)
            products = moments[missing] @ weights
            products[:, target] = products @ weights
            moments[missing, target, :] = moments[missing, :, target] = products
            steps.append((target, weights.tolist()))
        return cls(means, steps)

    def fill(self, df: DataFrame) -> DataFrame:
        if not self.means:
            return df
        columns = list(self.means)
        means = np.array(list(self.means.values()))
        steps = [(target, np.array(weights)) for target, weights in self.steps]

        @F.arrow_udf("array<double>")
        def impute_batch(vectors: pa.Array) -> pa.Array:
            centred = as_matrix(vectors) - means
            imputed = np.vstack([np.nan_to_num(centred.T), np.ones(len(centred))])
            for target, weights in steps:
                np.copyto(
                    imputed[target],
                    weights @ imputed,
                    where=np.isnan(centred[:, target]),
                )
            return as_vectors(imputed[:-1].T + means)

        incomplete_df, complete_df = _split_by_missingness(df, columns)
        incomplete_df = incomplete_df.withColumn(
            "_filled", impute_batch(F.expr(double_array(columns)))
        )
        imputed_df = with_expressions(
            incomplete_df,
            {
                name: f"coalesce({name}, _filled[{idx}])"
                for idx, name in enumerate(columns)
            },
        )
        return imputed_df.drop("_filled").unionByName(complete_df)


def _moments_by_pattern(
    train: DataFrame, means: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each missingness pattern's null mask and Gram matrix of (centred columns, 1), treating nulls as 0."""
    centre = np.array(list(means.values()))
    size = len(means) + 1

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            rows = np.column_stack(
                [
                    np.nan_to_num(as_matrix(batch["vector"]) - centre),
                    np.ones(batch.num_rows),
                ]
            )
            for pattern, row_idx in (
                batch.select(["pattern"]).to_pandas().groupby("pattern").indices.items()
            ):
                sums[pattern] += rows[row_idx].T @ rows[row_idx]
        flat_idx = np.arange(size**2)
        for pattern, products in sums.items():
            yield pa.record_batch(
                {
                    "pattern": [pattern] * len(flat_idx),
                    "slot": flat_idx,
                    "value": products.ravel(),
                }
            )

    pattern = " || ".join(f"IF({name} IS NULL, '1', '0')" for name in means)
    partial_sums = train.selectExpr(
        f"{pattern} AS pattern", f"{double_array(means)} AS vector"
    ).mapInArrow(sum_partition_moments, "pattern string, slot bigint, value double")
    sums = (
        aggregate_by(partial_sums, ["pattern", "slot"], {"value": "sum(value)"})
        .limit(MAX_MOMENT_VALUES + 1)
        .toArrow()
    )
    if sums.num_rows > MAX_MOMENT_VALUES:
        raise RowLimitExceededError(
            f"expected at most {MAX_MOMENT_VALUES // size**2} patterns of gaps"
        )
    sums = sums.sort_by([("pattern", "ascending"), ("slot", "ascending")])
    missing_mask = (
        np.array([list(pattern) for pattern in sums["pattern"].unique().to_pylist()])
        == "1"
    )
    return missing_mask, sums["value"].to_numpy().reshape(-1, size, size).copy()


def _fit_least_squares(
    moments: np.ndarray, target: int, tolerance: float = 1e-12
) -> np.ndarray:
    """Regress ``target`` on the other columns with an intercept, using minimum-norm slopes if the fit is not unique."""
    raw_moments = moments[:-1, :-1] / moments[-1, -1]
    mean = moments[-1, :-1] / moments[-1, -1]
    covariance = raw_moments - np.outer(mean, mean)
    predictors = np.flatnonzero(
        (covariance.diagonal() > tolerance * raw_moments.diagonal())
        & (np.arange(len(mean)) != target)
    )

    # Detect collinearity on the correlation matrix so that the check is independent of column scale.
    std = np.sqrt(covariance.diagonal()[predictors])
    eigvals, eigvecs = np.linalg.eigh(
        covariance[np.ix_(predictors, predictors)] / np.outer(std, std)
    )
    eigvecs = eigvecs / std[:, None]
    is_nonzero = eigvals > tolerance
    slopes = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ covariance[predictors, target] / eigvals[is_nonzero]
    )
    null_space, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])

    weights = np.zeros(len(moments))
    weights[predictors] = slopes - null_space @ (null_space.T @ slopes)
    weights[-1] = mean[target] - weights[:-1] @ mean
    return weights


type NumericImputer = MedianImputer | KNNImputer | ChainedImputer
NUMERIC_IMPUTERS = {
    "median": MedianImputer,
    "nearest": KNNImputer,
    "chained": ChainedImputer,
}
