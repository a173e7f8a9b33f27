"""Row schema shared by the local attribution methods. Feature values are stored in the ``inputs`` array column."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from stayrisk.functions.sql import with_expressions, string_array

# Adds a ``score`` column to a DataFrame with an ``inputs`` column.
type Scorer = Callable[[DataFrame], DataFrame]
# Scores a matrix of shape (features, rows) inside a task. Nulls are represented as NaN.
type MatrixScorer = Callable[[np.ndarray], np.ndarray]


def explode_by_feature(
    df: DataFrame, features: Sequence[str], array_columns: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per ``feature``. ``array_columns`` maps output columns to their source arrays."""
    exploded_df = df.selectExpr(
        "*", f"posexplode({string_array(features)}) AS (_place, feature)"
    )
    element_exprs = {
        name: f"{array_column}[_place]" for name, array_column in array_columns.items()
    }
    return with_expressions(exploded_df, element_exprs).drop(
        "_place", *array_columns.values()
    )
