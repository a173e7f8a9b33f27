"""Model-agnostic local linear surrogates (LIME; Ribeiro et al., 2016)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import ENCOUNTER_ID
from stayrisk.explain.rows import Scorer, explode_by_feature
from stayrisk.functions.numeric import count_true
from stayrisk.functions.sql import with_expressions, literal
from stayrisk.operators.joins import salted_lookup
from stayrisk.operators.matrices import as_matrix, as_vectors, row_chunks
from stayrisk.operators.quantiles import QUARTILES, distribution, quantiles
from stayrisk.operators.splitting import fetch_sample
from stayrisk.policy import SEED
from stayrisk.runtime import get_partition_count

NUM_NEIGHBOURS = 5000
# A neighbour that differs in m of d bins has weight exp(-m / (KERNEL_WIDTH * d)).
KERNEL_WIDTH = 1.125


def _quartile_bins(population: DataFrame, num_features: int) -> str:
    """Build an expression for each input's bin: the number of population quartiles below it, or -1 for null."""
    columns = {f"input_{index}": f"inputs[{index}]" for index in range(num_features)}
    quartile_rows = quantiles(
        distribution(with_expressions(population, columns), list(columns)), QUARTILES
    ).collect()
    edges = {feature: quartiles for feature, *quartiles in quartile_rows}
    bin_exprs = (
        f"IF({value} IS NULL, -1, {count_true(f'{value} > {literal(edge)}' for edge in edges.get(name, ()))})"
        for name, value in columns.items()
    )
    return f"array({', '.join(bin_exprs)})"


def _fit_local_coefficients(
    patterns: np.ndarray, neighbour_bins: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Regress neighbour scores on same-bin indicators by weighted least squares, once per bin pattern.

    The normal equations for all patterns are solved in one batch. Constant regressors get a coefficient of 0.
    """
    matches = neighbour_bins == patterns[:, :, None]
    sqrt_weights = np.exp(
        matches.sum(axis=1, keepdims=True, dtype=np.int16)
        / (2 * KERNEL_WIDTH * len(neighbour_bins))
    )
    sqrt_weights /= np.linalg.norm(sqrt_weights, axis=2, keepdims=True)
    has_variance = matches.any(axis=2, keepdims=True) & ~matches.all(
        axis=2, keepdims=True
    )
    design = (matches & has_variance) * sqrt_weights
    means = design @ sqrt_weights.mT
    response = sqrt_weights * (scores - (sqrt_weights**2 @ scores)[:, None])
    inverse_covariance = np.linalg.pinv(
        design @ design.mT - means * means.mT, rcond=1e-10, hermitian=True
    )
    return (has_variance * (inverse_covariance @ (design @ response.mT)))[:, :, 0]


def local_surrogates(
    scorer: Scorer,
    features: Sequence[str],
    population: DataFrame,
    rows: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Fit local surrogates and return ``bin_no`` and the same-bin indicator's ``coefficient`` per row and ``feature``.

    Both DataFrames need encounter_id and ``inputs`` columns and are evaluated several times. Synthetic neighbours
    sample each feature independently from the population, so they are scored once and reused for all rows; only
    their weights differ. Rows with identical bins share one fit.
    """
    spark = rows.sparkSession
    population_size = population.count()
    if not population_size or not features:
        empty_df = with_expressions(
            rows.limit(0), {"bins": "array(0)", "slopes": "array(0D)"}
        )
        return explode_by_feature(
            empty_df, features, {"bin_no": "bins", "coefficient": "slopes"}
        )

    bins_expr = _quartile_bins(population, len(features))
    rng = np.random.default_rng(seed)
    sampled_inputs = as_matrix(
        fetch_sample(
            population, 2 * neighbours, population_size, "neighbours", seed=seed
        )["inputs"]
    )
    neighbour_inputs = rng.permuted(
        np.resize(rng.permutation(sampled_inputs), (neighbours, len(features))), axis=0
    )
    scored_df = scorer(
        spark.createDataFrame(pa.table({"inputs": as_vectors(neighbour_inputs)}))
    )
    scored_table = scored_df.selectExpr(f"{bins_expr} AS bins", "score").toArrow()
    neighbour_bins = as_matrix(scored_table["bins"]).T.astype(np.int8, order="C")
    scores = scored_table["score"].to_numpy()

    @F.arrow_udf("array<double>")
    def fit_surrogates(row_bins: pa.Array) -> pa.Array:
        patterns = as_matrix(row_bins).astype(np.int8)
        chunks = row_chunks(len(patterns), neighbour_bins.size, entries=2**20)
        return as_vectors(
            np.vstack(
                [
                    _fit_local_coefficients(patterns[chunk], neighbour_bins, scores)
                    for chunk in chunks
                ]
            )
        )

    binned_df = with_expressions(rows, {"bins": bins_expr})
    coefficients_df = (
        binned_df.select("bins")
        .distinct()
        .repartition(get_partition_count(spark))
        .withColumn("slopes", fit_surrogates("bins"))
    )
    return explode_by_feature(
        salted_lookup(binned_df, coefficients_df, "bins", ENCOUNTER_ID),
        features,
        {"bin_no": "bins", "coefficient": "slopes"},
    )
