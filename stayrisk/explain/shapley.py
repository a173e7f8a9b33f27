"""Shapley values: exact TreeSHAP for boosted trees, and permutation sampling for any model.

Feature values are read from the ``inputs`` array column. Results have one row per input row and ``feature``, with
the feature's ``value`` and its ``contribution``.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import ENCOUNTER_ID
from stayrisk.explain.rows import MatrixScorer, Scorer, explode_by_feature
from stayrisk.functions.randomness import random_below
from stayrisk.functions.sql import (
    with_expressions,
    double_array,
    literal,
    aggregate_by,
    string_array,
)
from stayrisk.learning.leaf_model import Leaf, LeafModel
from stayrisk.operators.matrices import as_matrix, as_vectors, row_chunks
from stayrisk.operators.splitting import fetch_sample
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint, get_partition_count

# Each explained row is assigned one of NUM_DESIGNS sampling designs, each a set of NUM_PERMUTATIONS permutation paths.
NUM_PERMUTATIONS = 64
NUM_DESIGNS = 32
# With up to this many features on a leaf's path, enumerating all pass/fail patterns is cheaper than np.unique.
_TABULATED_PLAYERS = 6
_RESULT_ARRAYS = {"value": "inputs", "contribution": "contributions"}


def _leaf_shapley_values(
    passed: np.ndarray, fractions: np.ndarray, nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for each row of ``passed`` in a product game with one factor per feature.

    A feature's factor is whether the row satisfies its split conditions if it is in the coalition, and its training
    fraction otherwise. Averaging over permutations equals integrating over the probability t that each other feature
    is in the coalition. The integrand is a polynomial in t, so Gauss-Legendre quadrature is exact.
    """
    deltas = passed - fractions
    factors = fractions + (nodes[:, None, None] + 1) / 2 * deltas
    leave_one_out_products = np.where(
        np.eye(len(fractions), dtype=bool), 1, factors[:, :, None, :]
    ).prod(axis=3)
    return deltas * np.tensordot(weights / 2, leave_one_out_products, axes=1)


class _LeafGame(NamedTuple):
    """A leaf's cooperative game. Players index ``inputs``; each has (cut, above) conditions and a training fraction."""

    value: float
    players: list[int]
    tests: list[list[tuple[float, bool]]]
    fractions: np.ndarray


def _build_leaf_game(leaf: Leaf, feature_indices: dict[str, int]) -> _LeafGame:
    features = sorted({branch.feature for branch in leaf.path})
    branches_by_feature = [
        [branch for branch in leaf.path if branch.feature == name] for name in features
    ]
    return _LeafGame(
        leaf.value,
        [feature_indices[name] for name in features],
        [
            [(branch.cut, branch.above) for branch in branches]
            for branches in branches_by_feature
        ],
        np.array(
            [
                math.prod(branch.fraction for branch in branches)
                for branches in branches_by_feature
            ]
        ),
    )


def compute_tree_shap(model: LeafModel, rows: DataFrame) -> DataFrame:
    """Compute exact SHAP values without a shuffle. They sum to the row's log-odds minus ``base_value``."""
    return explode_by_feature(
        _with_contributions(model, rows), model.features, _RESULT_ARRAYS
    )


def get_top_tree_contributions(
    model: LeafModel, rows: DataFrame, terms: Sequence[str], top: int
) -> DataFrame:
    """Return each row's ``top`` exact contributions, by magnitude then name, and the sum of the rest. No shuffle.

    ``rows`` must also have a ``features`` vector aligned with ``terms``. Terms that no tree uses contribute 0.
    """
    feature_indices = {name: index for index, name in enumerate(model.features)}
    contributions_expr = double_array(
        f"contributions[{feature_indices[term]}]" if term in feature_indices else "0"
        for term in terms
    )
    reason_expr = f"struct(-abs(share), {string_array(terms)}[at] AS term, features[at] AS encoded_value, share AS contribution)"
    ranked_df = with_expressions(
        _with_contributions(model, rows),
        {
            "reasons": f"sort_array(transform({contributions_expr}, (share, at) -> {reason_expr}))"
        },
    )
    top_reasons_df = ranked_df.selectExpr(
        "*",
        f"aggregate(slice(reasons.contribution, {top + 1}, {len(terms)}), 0D, (a, b) -> a + b) AS other_contributions",
        f"slice(reasons, 1, {top}) AS strongest",
    ).drop("features", "inputs", "contributions", "reasons")
    exploded_df = top_reasons_df.selectExpr(
        "*", "posexplode_outer(strongest) AS (_place, _reason)"
    )
    fields = (f"_reason.{name}" for name in ("term", "encoded_value", "contribution"))
    return exploded_df.selectExpr("*", "_place + 1 AS reason_rank", *fields).drop(
        "strongest", "_place", "_reason"
    )


def _with_contributions(model: LeafModel, rows: DataFrame) -> DataFrame:
    feature_indices = {name: index for index, name in enumerate(model.features)}
    games = [
        _build_leaf_game(leaf, feature_indices) for leaf in model.leaves if leaf.path
    ]
    quadrature = leggauss(
        max((len(game.players) for game in games), default=0) // 2 + 1
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(as_matrix(inputs).T)
        contributions = np.zeros_like(values)
        for game in games:
            bits = 1 << np.arange(len(game.players))
            pattern_ids = sum(
                bit
                * np.all(
                    [
                        (values[player] > threshold) == above
                        for threshold, above in conditions
                    ],
                    axis=0,
                )
                for bit, player, conditions in zip(
                    bits, game.players, game.tests, strict=True
                )
            )
            # Rows with the same pass/fail pattern have the same SHAP values, so compute each pattern once.
            if len(game.players) <= _TABULATED_PLAYERS:
                patterns = np.arange(2 ** len(game.players))
            else:
                patterns, pattern_ids = np.unique(pattern_ids, return_inverse=True)
            shap_values = game.value * _leaf_shapley_values(
                (patterns[:, None] & bits) > 0, game.fractions, *quadrature
            )
            for player, player_shap_values in zip(
                game.players, shap_values.T, strict=True
            ):
                contributions[player] += player_shap_values[pattern_ids]
        return as_vectors(contributions.T)

    base_value = math.fsum(
        leaf.value * math.prod(branch.fraction for branch in leaf.path)
        for leaf in model.leaves
    )
    return rows.withColumns(
        {
            "contributions": compute_contributions("inputs"),
            "base_value": F.lit(base_value),
        }
    )


def _sample_permutation_paths(
    background: pa.Table, num_features: int, orderings: int, rng: np.random.Generator
) -> pa.Table:
    """Sample paths for each ``design`` that turn a background row into the explained row, one feature per step.

    A design's starting rows are stratified by background score, and each permutation is followed by its reverse
    (antithetic sampling). A step's score is added for the ``entered`` feature and subtracted for the ``next`` one.
    """
    background_inputs = as_matrix(background.sort_by("score")["inputs"])
    design, path, step = np.indices((NUM_DESIGNS, orderings, num_features + 1)).reshape(
        3, -1
    )
    start_indices = (
        (np.arange(orderings) + rng.random((NUM_DESIGNS, orderings)))
        * len(background_inputs)
        / orderings
    ).astype(int)
    permutations = rng.random((NUM_DESIGNS, orderings, num_features)).argsort(axis=2)
    permutations[:, 1::2] = permutations[:, :-1:2, ::-1]
    padded = np.pad(permutations, ((0, 0), (0, 0), (1, 1)), constant_values=-1)
    return pa.table(
        {
            "design": design,
            "background": as_vectors(background_inputs[start_indices[design, path]]),
            "is_own": as_vectors(
                permutations.argsort(axis=2)[design, path] < step[:, None]
            ),
            "entered": padded[design, path, step],
            "next": padded[design, path, step + 1],
        }
    )


def _evaluate_paths_as_rows(
    scorer: Scorer,
    instances_df: DataFrame,
    paths: pa.Table,
    num_features: int,
    orderings: int,
) -> DataFrame:
    """Compute each feature's mean marginal contribution over a row's paths, as the array column ``raw``."""
    indices = range(num_features)
    masked_df = with_expressions(
        instances_df.join(
            F.broadcast(instances_df.sparkSession.createDataFrame(paths)), "design"
        ),
        {
            "inputs": double_array(
                f"IF(is_own[{index}], own[{index}], background[{index}])"
                for index in indices
            )
        },
    )
    contribution_exprs = (
        f"sum(IF(entered = {index}, score, IF(next = {index}, -score, 0))) / {orderings}"
        for index in indices
    )
    return aggregate_by(
        scorer(masked_df), [ENCOUNTER_ID], {"raw": double_array(contribution_exprs)}
    )


def _evaluate_paths_in_batches(
    scorer: MatrixScorer,
    instances_df: DataFrame,
    paths: pa.Table,
    num_features: int,
    orderings: int,
) -> DataFrame:
    """Vectorized :func:`_evaluate_paths_as_rows` that scores the steps of a few dozen rows at a time as one matrix."""
    broadcast_paths = instances_df.sparkSession.sparkContext.broadcast(paths)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = broadcast_paths.value
        num_steps = orderings * (num_features + 1)
        background, masks = (
            as_matrix(steps[name]).reshape(NUM_DESIGNS, num_steps, -1)
            for name in ("background", "is_own")
        )
        # For each path and feature, the step after which the feature enters the coalition.
        entry_steps = (
            steps["next"]
            .to_numpy()
            .reshape(NUM_DESIGNS, orderings, -1)[:, :, :-1]
            .argsort(axis=2)
        )
        entry_steps += np.arange(0, num_steps, num_features + 1)[:, None]
        for batch in batches:
            inputs = as_matrix(batch["own"])
            designs = batch["design"].to_numpy()
            contributions = np.empty_like(inputs)
            for design in np.unique(designs):
                row_indices = np.flatnonzero(designs == design)
                design_mask, design_background = (
                    matrix[design].T.copy()[:, None] for matrix in (masks, background)
                )
                for chunk in row_chunks(len(row_indices), num_steps, entries=2**15):
                    masked_inputs = np.where(
                        design_mask,
                        inputs[row_indices[chunk]].T.copy()[:, :, None],
                        design_background,
                    )
                    scores = scorer(masked_inputs.reshape(num_features, -1)).reshape(
                        masked_inputs.shape[1:]
                    )
                    contributions[row_indices[chunk]] = np.diff(scores)[
                        :, entry_steps[design]
                    ].mean(axis=1)
            yield pa.record_batch(
                {ENCOUNTER_ID: batch[ENCOUNTER_ID], "raw": as_vectors(contributions)}
            )

    return instances_df.mapInArrow(
        evaluate_batches,
        f"{ENCOUNTER_ID} {dict(instances_df.dtypes)[ENCOUNTER_ID]}, raw array<double>",
    )


def sampled_shapley(
    scorer: Scorer,
    features: Sequence[str],
    population: DataFrame,
    rows: DataFrame,
    orderings: int = NUM_PERMUTATIONS,
    seed: int = SEED,
    matrix_scorer: MatrixScorer | None = None,
) -> DataFrame:
    """Estimate Shapley values of the score by permutation sampling, filling masked features from ``population``.

    Both DataFrames need encounter_id, ``inputs`` and ``score`` columns and are evaluated several times. The model is
    treated as a black box. The sampling residual is distributed in proportion to absolute contribution, so a row's
    contributions plus ``base_value`` (the population's mean score) sum to its score.

    Each row needs about a thousand model evaluations. Pass the same model as ``matrix_scorer`` to run them in NumPy
    instead of as Spark rows.
    """
    population_size, base_value = population.selectExpr(
        "count(*)", "avg(score)"
    ).first()
    if not population_size or not features:
        contributions_df = with_expressions(
            rows.limit(0), {"contributions": "inputs", "base_value": "score"}
        )
        return explode_by_feature(contributions_df, features, _RESULT_ARRAYS)

    background = fetch_sample(
        population,
        4 * NUM_DESIGNS * orderings,
        population_size,
        "background",
        seed=seed,
    )
    paths = _sample_permutation_paths(
        background, len(features), orderings, np.random.default_rng(seed)
    )
    instances_df = rows.selectExpr(
        ENCOUNTER_ID,
        "inputs AS own",
        f"{random_below(NUM_DESIGNS, seed, 'design', ENCOUNTER_ID)} AS design",
    )
    instances_df = instances_df.repartition(
        get_partition_count(rows.sparkSession), ENCOUNTER_ID
    )
    if matrix_scorer:
        estimates_df = _evaluate_paths_in_batches(
            matrix_scorer, instances_df, paths, len(features), orderings
        )
    else:
        estimates_df = _evaluate_paths_as_rows(
            scorer, instances_df, paths, len(features), orderings
        )
    residuals_df = with_expressions(
        rows.join(checkpoint(estimates_df), ENCOUNTER_ID),
        {
            "base_value": literal(base_value),
            "excess": f"aggregate(raw, {literal(base_value)} - score, (sum, c) -> sum + c)",
            "magnitude": "aggregate(raw, 0D, (sum, c) -> sum + abs(c))",
        },
    )
    weight_expr = f"coalesce(try_divide(abs(c), magnitude), 1 / {len(features)})"
    contributions_df = with_expressions(
        residuals_df,
        {"contributions": f"transform(raw, c -> c - excess * {weight_expr})"},
    )
    return explode_by_feature(
        contributions_df.drop("raw", "excess", "magnitude"), features, _RESULT_ARRAYS
    )
