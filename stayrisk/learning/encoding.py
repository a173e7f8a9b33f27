"""Per-feature encoders: clipping and scaling for numeric features, one-hot encoding for categorical features."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayrisk.functions.numeric import clip
from stayrisk.functions.parsing import fill_unknown
from stayrisk.functions.sql import with_expressions, literal, is_in, quote, aggregate_by
from stayrisk.learning.stored_features import StoredFeatures
from stayrisk.operators.ordering import running_totals
from stayrisk.operators.profiling import cell_counts
from stayrisk.operators.quantiles import distribution, moments, with_quantiles
from stayrisk.runtime import checkpoint

CLIP_FRACTION = Fraction(5, 1000)
MIN_LEVEL_FREQUENCY = Fraction(1, 100)
INDICATOR_PREFIX = "missingindicator_"

_NON_NULL_COUNT = "IF(value IS NULL, 0, times)"


@dataclass(frozen=True)
class ScalingStats:
    """A feature's clipping bounds, and the mean and population standard deviation of its clipped training values."""

    low: float
    high: float
    mean: float
    deviation: float

    def clipped(self, value: str) -> str:
        return clip(f"double({value})", literal(self.low), literal(self.high))

    def scaled(self, value: str) -> str:
        """Return SQL that clips and standardises ``value``. A standard deviation of 0 is treated as 1."""
        return f"(({self.clipped(value)} - {literal(self.mean)}) / {literal(self.deviation or 1.0)})"


def fit_scales(
    train: DataFrame, columns: Sequence[str], clip_fraction: Fraction = CLIP_FRACTION
) -> dict[str, ScalingStats]:
    """Fit scaling statistics, clipping ``clip_fraction`` at each tail. Columns with no training values are omitted."""
    return (
        _compute_scales(distribution(train, columns), clip_fraction) if columns else {}
    )


def _compute_scales(
    distribution_df: DataFrame, clip_fraction: Fraction
) -> dict[str, ScalingStats]:
    quantiles_df = with_quantiles(
        distribution_df,
        {"low": clip_fraction, "median": Fraction(1, 2), "high": 1 - clip_fraction},
    )
    clipped_moments = moments(clip("value", "low", "high"), "median")
    statistics = aggregate_by(
        quantiles_df, ["feature", "low", "high", "n_total"], clipped_moments
    )
    return {
        row.feature: ScalingStats(
            row.low, row.high, row.mean, math.sqrt(row.squared_deviations / row.n_total)
        )
        for row in statistics.collect()
    }


def _cell_counts(
    train: DataFrame | StoredFeatures, columns: Sequence[str], dtype: str
) -> DataFrame:
    return (
        train.cell_counts(columns, dtype)
        if isinstance(train, StoredFeatures)
        else cell_counts(train, columns, dtype)
    )


class ValueCounts:
    """Value counts of numeric columns, including nulls. All statistics are derived from this single pass."""

    def __init__(self, train: DataFrame | StoredFeatures, columns: Sequence[str]):
        counts = _cell_counts(train, columns, "double").selectExpr(
            "feature",
            "value",
            f"{_NON_NULL_COUNT} AS n",
            f"times - {_NON_NULL_COUNT} AS gaps",
        )
        cum_counts = running_totals(counts, ["feature"], ["value"], ["n", "gaps"])
        self._table = checkpoint(with_quantiles(cum_counts, {"median": Fraction(1, 2)}))

    def profile(self) -> dict[str, Row]:
        """Return each column's ``median``, whether it has nulls (``has_gaps``) and whether it ``varies``.

        Null counts as a distinct value.
        """
        aggregations = {
            "median": "max(median)",
            "has_gaps": "sum(gaps) > 0",
            "varies": "count(*) > 1",
        }
        return {
            row.feature: row
            for row in aggregate_by(self._table, ["feature"], aggregations).collect()
        }

    def scales_after_median_fill(
        self, clip_fraction: Fraction = CLIP_FRACTION
    ) -> dict[str, ScalingStats]:
        """Return the equivalent of :func:`fit_scales` for the median-imputed columns and their missing indicators."""
        # Nulls are counted at the median. Half the values lie below it, unless the median is itself an observed
        # value, in which case that value's row supplies the running count.
        running_count = "IF(value IS NULL, gaps + n_total div 2, n_running + IF(value >= median, gaps_total, 0))"
        indicator = f"{literal(INDICATOR_PREFIX)} || feature"
        row_count = "n_total + gaps_total"
        imputed_df = self._table.where("n_total > 0").selectExpr(
            "gaps",
            f"{row_count} AS rows",
            f"""stack(
            3,
            true, feature, coalesce(value, median), n + gaps, {running_count},
            false, {indicator}, 0D, n_total, n_total,
            false, {indicator}, 1D, gaps, {row_count}
        ) AS (is_own, name, filled, times, running)""",
        )
        distribution_df = imputed_df.where("is_own OR gaps > 0").select(
            "name", "filled", "times", "running", "rows"
        )
        return _compute_scales(
            distribution_df.toDF("feature", "value", "n", "n_running", "n_total"),
            clip_fraction,
        )


@dataclass(frozen=True)
class CategoryLevels:
    """A categorical feature's frequent training levels, whether it had rare levels, and whether it was non-constant."""

    frequent: list[str]
    has_rare: bool
    varies: bool


def fit_levels(
    train: DataFrame | StoredFeatures,
    columns: Sequence[str],
    min_frequency: Fraction = MIN_LEVEL_FREQUENCY,
) -> dict[str, CategoryLevels]:
    """Find the frequent levels of each column, treating null as 'Unknown'.

    Only frequent levels are collected to the driver, at most ``1 / min_frequency`` per feature.
    """
    if not columns:
        return {}
    value_counts = with_expressions(
        _cell_counts(train, columns, "string"), {"level": fill_unknown("value")}
    )
    counts = checkpoint(
        aggregate_by(
            value_counts,
            ["feature", "level"],
            {"n": "sum(times)", "recorded": f"sum({_NON_NULL_COUNT})"},
        )
    )
    totals = aggregate_by(counts, ["feature"], {"n_total": "sum(n)"})
    is_frequent = (
        f"n * {min_frequency.denominator} >= n_total * {min_frequency.numerator}"
    )
    levels = aggregate_by(
        counts.join(F.broadcast(totals), "feature"),
        ["feature"],
        {
            "frequent": f"sort_array(collect_list(level) FILTER (WHERE {is_frequent}))",
            "has_rare": f"bool_or(NOT {is_frequent})",
            "varies": "count(*) > 1 OR sum(recorded) NOT IN (0, sum(n))",
        },
    )
    return {feature: CategoryLevels(*fields) for feature, *fields in levels.collect()}


def one_hot_conditions(levels: Mapping[str, CategoryLevels]) -> dict[str, str]:
    """Return the SQL condition under which each one-hot column is 1, sorted by column name.

    Rare and unseen levels map to '<feature>_infrequent' if training had a rare level, and otherwise to all zeros.
    """
    conditions = defaultdict(list)
    for feature, feature_levels in levels.items():
        value = fill_unknown(f"string({quote(feature)})")
        for level in feature_levels.frequent:
            conditions[f"{feature}_{level}"].append(f"{value} = {literal(level)}")
        if feature_levels.has_rare:
            conditions[f"{feature}_infrequent"].append(
                f"NOT {is_in(value, feature_levels.frequent)}"
            )
    return {name: " OR ".join(conditions[name]) for name in sorted(conditions)}


def active_one_hot_names(levels: Mapping[str, CategoryLevels]) -> str:
    """Return a SQL expression for the sorted names of the one-hot columns that are 1."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in one_hot_conditions(levels).items()
    )
    return f"array_compact(CAST(array({', '.join(names)}) AS array<string>))"
