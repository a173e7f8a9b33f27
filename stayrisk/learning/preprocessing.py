"""The preprocessing pipeline that converts features to a model input vector, fitted on training rows only."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from stayrisk.columns import FEATURES, FeatureRoles, validate_no_leakage
from stayrisk.functions.numeric import flag
from stayrisk.functions.parsing import UNKNOWN
from stayrisk.functions.sql import with_expressions, double_array
from stayrisk.learning.encoding import (
    INDICATOR_PREFIX,
    CategoryLevels,
    ScalingStats,
    ValueCounts,
    fit_levels,
    fit_scales,
    one_hot_conditions,
)
from stayrisk.learning.imputation import NUMERIC_IMPUTERS, MedianImputer, NumericImputer
from stayrisk.learning.stored_features import Columns, Encoder, StoredFeatures
from stayrisk.runtime import run_concurrently
from stayrisk.sources.folders import Folder


def _missing_indicators(features: Sequence[str]) -> dict[str, str]:
    return {INDICATOR_PREFIX + name: flag(f"{name} IS NULL") for name in features}


def _fit_numeric_features(
    train: DataFrame | StoredFeatures, roles: FeatureRoles, imputation: str
) -> tuple[dict[str, Row], NumericImputer, dict[str, ScalingStats]]:
    """Return the quantitative feature profiles, the fitted imputer and the post-imputation scaling statistics."""
    spark = train.sparkSession
    if imputation == "median":
        value_counts = ValueCounts(train, roles.quantitative)
        profile, scales = run_concurrently(
            spark, [value_counts.profile, value_counts.scales_after_median_fill]
        )
        medians = {
            name: profile[name].median if name in profile else None
            for name in roles.numeric
        }
        return profile, MedianImputer(medians), scales
    profile, imputer = run_concurrently(
        spark,
        [
            lambda: ValueCounts(train, roles.quantitative).profile(),
            lambda: NUMERIC_IMPUTERS[imputation].fit(train, roles.numeric),
        ],
    )
    indicators = _missing_indicators(
        [
            name
            for name, row in profile.items()
            if row.has_gaps and name in roles.numeric
        ]
    )
    return (
        profile,
        imputer,
        fit_scales(
            imputer.fill(with_expressions(train, indicators)),
            [*roles.numeric, *indicators],
        ),
    )


def _encode_columns(
    medians: Mapping[str, float],
    scales: Mapping[str, tuple[float, float, float, float]],
    unchanged: Sequence[str],
    levels: Mapping[str, tuple[list[str], bool]],
    columns: Columns,
) -> np.ndarray:
    numeric_cols, one_hot_cols = {}, defaultdict(bool)
    for name, (low, high, mean, stddev) in scales.items():
        values, indices = columns[
            name if name in medians else name.removeprefix(INDICATOR_PREFIX)
        ]
        imputed = np.array(
            values.fill_null(medians[name]) if name in medians else values.is_null(),
            float,
        )
        # Match Spark's ordering, where NaN is greater than any other number.
        numeric_cols[name] = (
            (np.fmin(np.maximum(imputed, low), high) - mean) / (stddev or 1.0)
        ).take(indices)
    for name in unchanged:
        values, indices = columns[name]
        numeric_cols[name] = values.to_numpy(zero_copy_only=False).take(indices)
    for name, (frequent_levels, has_rare) in levels.items():
        values, indices = columns[name]
        level_lookup = pc.index_in(
            values.fill_null(UNKNOWN.encode()), pa.array(frequent_levels, pa.binary())
        )
        level_codes = (
            level_lookup.fill_null(len(frequent_levels)).to_numpy().take(indices)
        )
        for code, level in enumerate(
            [*frequent_levels, "infrequent"] if has_rare else frequent_levels
        ):
            one_hot_cols[f"{name}_{level}"] |= level_codes == code
    encoded_cols = numeric_cols | one_hot_cols
    return np.array([encoded_cols[name] for name in sorted(encoded_cols)], float)


@dataclass(frozen=True)
class Preprocessor:
    """Imputes, clips and scales numeric features, passes flags and ordinals through, and one-hot encodes categories.

    ``inputs`` lists the features that vary in the training data; constant features are excluded. ``indicated`` lists
    the numeric inputs that had nulls in training, each of which gets a missing-value indicator column.
    """

    inputs: list[str]
    indicated: list[str]
    imputation: str
    imputer: NumericImputer
    scales: dict[str, ScalingStats]
    unchanged: list[str]
    levels: dict[str, CategoryLevels]

    @classmethod
    def fit(
        cls,
        train: DataFrame | StoredFeatures,
        roles: FeatureRoles = FEATURES,
        imputation: str = "median",
    ) -> Self:
        """Fit the preprocessor with the given ``imputation`` strategy: 'median', 'nearest' or 'chained'.

        Only 'median' can be fitted on stored features, because it needs just the value counts of each column.
        """
        validate_no_leakage(roles.names)
        (profile, imputer, scales), levels = run_concurrently(
            train.sparkSession,
            [
                lambda: _fit_numeric_features(train, roles, imputation),
                lambda: fit_levels(train, roles.nominal),
            ],
        )
        non_constant = roles.only(
            [name for name, stats in (profile | levels).items() if stats.varies]
        )
        cols_with_nulls = [
            name for name in non_constant.numeric if profile[name].has_gaps
        ]
        return cls(
            inputs=list(non_constant.names),
            indicated=cols_with_nulls,
            imputation=imputation,
            imputer=imputer,
            scales={
                name: scales[name]
                for name in [
                    *non_constant.numeric,
                    *_missing_indicators(cols_with_nulls),
                ]
            },
            unchanged=[*non_constant.flags, *non_constant.ordinal],
            levels={name: levels[name] for name in non_constant.nominal},
        )

    def _columns(self) -> dict[str, str]:
        column_exprs = {
            **{name: scale.scaled(name) for name, scale in self.scales.items()},
            **{name: name for name in self.unchanged},
            **{
                name: flag(condition)
                for name, condition in one_hot_conditions(self.levels).items()
            },
        }
        return dict(sorted(column_exprs.items()))

    @property
    def column_names(self) -> list[str]:
        """The encoded column names, in feature vector order."""
        return list(self._columns())

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``features``. Nulls in the numeric input columns are also imputed in the result."""
        imputed_df = self.imputer.fill(
            with_expressions(df, _missing_indicators(self.indicated))
        )
        return with_expressions(
            imputed_df, {"features": double_array(self._columns().values())}
        )

    def encoder(self) -> Encoder:
        """Return an encoder for stored features that matches :meth:`encode`. Requires median imputation."""
        scales = {name: astuple(scale) for name, scale in self.scales.items()}
        levels = {
            name: (fitted.frequent, fitted.has_rare)
            for name, fitted in self.levels.items()
        }
        return partial(
            _encode_columns, self.imputer.medians, scales, self.unchanged, levels
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("preprocessing", asdict(replace(self, imputer=None)))
        folder.write_json("column_names", self.column_names)
        self.imputer.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        loaded = cls(**folder.read_json("preprocessing"))
        return replace(
            loaded,
            imputer=NUMERIC_IMPUTERS[loaded.imputation].load(folder),
            scales={
                name: ScalingStats(**scale) for name, scale in loaded.scales.items()
            },
            levels={
                name: CategoryLevels(**levels) for name, levels in loaded.levels.items()
            },
        )
