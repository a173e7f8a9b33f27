"""Patient segmentation with k-means, selecting the number of clusters by silhouette score.

The count features have rare, extreme outliers, so a single k-means run often converges to a poor local optimum. Multiple
restarts for every k therefore run together: each pass over the data initialises or updates the centres of all runs.
"""

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.columns import ENCOUNTER_ID
from stayrisk.functions.randomness import uniform
from stayrisk.functions.sql import with_expressions, double_array, literal, aggregate_by
from stayrisk.learning.projection import Standardizer
from stayrisk.operators.matrices import (
    as_matrix,
    serialize_batches,
    row_chunks,
    squared_distances,
    sum_over_batches,
    deserialize_batches,
)
from stayrisk.operators.splitting import fetch_sample
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint, get_partition_count

SILHOUETTE_SAMPLE_SIZE = 3000
NUM_RESTARTS = 16
MAX_ITERATIONS = 100
# A run has converged when an iteration reassigns at most this fraction of the rows.
CONVERGENCE_TOLERANCE = 0.005


class _Solution(NamedTuple):
    centres: np.ndarray
    sizes: np.ndarray
    cost: float


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the best solution's centres and the mean Euclidean silhouette score of each k evaluated."""

    space: Standardizer
    centres: np.ndarray
    silhouettes: dict[int, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        sizes: Iterable[int] = range(2, 7),
        seed: int = SEED,
    ) -> Self:
        """Fit k-means for each k in ``sizes`` and return the model with the best silhouette score.

        ``df`` is scanned several times. A k is skipped only if it exceeds the number of distinct points.
        """
        standardizer = Standardizer.fit(df, columns)
        vector_expr = f"{double_array(standardizer.coordinates)} AS vector"
        distinct_df = aggregate_by(
            df, columns, {"weight": "double(count(*))", "id": f"min({ENCOUNTER_ID})"}
        )
        points = checkpoint(
            distinct_df.selectExpr("id", "weight", vector_expr).repartition(
                get_partition_count(df.sparkSession), "id"
            )
        )

        sizes = sorted(sizes)
        restart_centres = _init_centres(
            points, [np.empty((0, len(columns)))] * NUM_RESTARTS, sizes[-1], seed
        )
        initial_centres = [
            centres[:k]
            for k in sizes
            for centres in restart_centres
            if k <= len(centres)
        ]
        if not initial_centres:
            raise ValueError("there are too few distinct points to cluster")
        by_cost_desc = sorted(
            _run_lloyd_iterations(points, initial_centres, standardizer.rows, seed),
            key=lambda solution: -solution.cost,
        )
        best_by_k = {len(solution.centres): solution for solution in by_cost_desc}
        solutions = [best_by_k[k] for k in sorted(best_by_k)]

        sample = fetch_sample(
            df.selectExpr(ENCOUNTER_ID, vector_expr),
            SILHOUETTE_SAMPLE_SIZE,
            standardizer.rows,
            "silhouette",
            seed=seed,
        )
        silhouettes = _compute_silhouette_scores(
            points, as_matrix(sample["vector"]), solutions
        )
        best = max(solutions, key=lambda solution: silhouettes[len(solution.centres)])
        return cls(standardizer, best.centres, silhouettes)

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the zero-based index of the nearest centre."""
        candidates = ", ".join(
            f"struct({literal(centre @ centre / 2)} - {self.space.dot(centre)} AS remoteness, {cluster_id} AS number)"
            for cluster_id, centre in enumerate(self.centres)
        )
        return with_expressions(df, {"cluster_no": f"least({candidates}).number"})


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index, the lowest on ties. Loops because ``argmin`` is slow on such a short axis."""
    relative_distances = -centres @ points.T
    relative_distances += (centres**2).sum(axis=1, keepdims=True) / 2
    min_distances = relative_distances[0]
    nearest = np.zeros(len(points), np.min_scalar_type(len(centres)))
    for cluster_id in np.arange(1, len(centres), dtype=nearest.dtype):
        np.maximum(
            nearest,
            cluster_id * (relative_distances[cluster_id] < min_distances),
            out=nearest,
        )
        np.minimum(min_distances, relative_distances[cluster_id], out=min_distances)
    return nearest


def _membership_matrix(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return a (centre, point) matrix with each point's weight at its nearest centre and zero elsewhere."""
    return (_nearest(points, centres) == np.arange(len(centres))[:, None]) * weights


def _init_centres(
    points: DataFrame, restarts: list[np.ndarray], num_new_centres: int, seed: int
) -> list[np.ndarray]:
    """Add ``num_new_centres`` to each restart, sampling all points by squared distance to their nearest centre (k-means++).

    Each point gets an exponentially distributed key with its sampling weight as the rate, and the smallest key is selected.
    """
    for centre_index in range(num_new_centres):
        uniforms_expr = double_array(
            uniform(seed, f"centre {centre_index} of {restart}", "id")
            for restart in range(len(restarts))
        )
        candidates_df = with_expressions(points, {"luck": uniforms_expr}).mapInArrow(
            partial(_sample_centre_candidates, restarts=restarts),
            "restart bigint, time double, vector array<double>",
        )
        new_centres = dict(
            aggregate_by(
                candidates_df, ["restart"], {"vector": "min_by(vector, time)"}
            ).collect()
        )
        restarts = [
            np.vstack([centres, new_centres[i]]) if i in new_centres else centres
            for i, centres in enumerate(restarts)
        ]
    return restarts


def _sample_centre_candidates(
    batches: Iterator[pa.RecordBatch], restarts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = as_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        uniforms = as_matrix(batch["luck"]).T
        coordinates = points.T.copy()
        for restart, centres in enumerate(restarts):
            sq_distances = [
                ((coordinates - centre[:, None]) ** 2).sum(axis=0) for centre in centres
            ]
            sampling_weights = weights * (
                np.min(sq_distances, axis=0) if sq_distances else 1
            )
            if (eligible_rows := np.flatnonzero(sampling_weights)).size:
                sampling_keys = (
                    -np.log1p(-uniforms[restart, eligible_rows])
                    / sampling_weights[eligible_rows]
                )
                candidate = points[eligible_rows[sampling_keys.argmin()]]
                yield pa.record_batch(
                    {
                        "restart": [restart],
                        "time": [sampling_keys.min()],
                        "vector": [candidate],
                    }
                )


def _per_centre_sums(
    points: DataFrame, aggregate_batch, solutions: Sequence[np.ndarray], width: int
) -> list[np.ndarray]:
    """Sum per-batch matrices with one row per centre across all solutions, then split the result by solution."""
    end_offsets = np.cumsum([len(centres) for centres in solutions])
    return np.split(
        sum_over_batches(points, aggregate_batch, end_offsets[-1] * width).reshape(
            -1, width
        ),
        end_offsets[:-1],
    )


def _step_sums(
    batch: pa.RecordBatch, runs: list[tuple[np.ndarray, np.ndarray | None]]
) -> np.ndarray:
    """Return each cluster's weighted coordinate sums, total weight and weight of newly assigned points."""
    points = as_matrix(batch["vector"])
    weights = batch["weight"].to_numpy()
    point_stats = np.asfortranarray(
        np.column_stack([points, np.ones((len(points), 2))])
    )
    run_sums = []
    points = point_stats[:, :-2]
    for centres, previous_centres in runs:
        nearest = _nearest(points, centres)
        point_stats[:, -1] = previous_centres is None or nearest != _nearest(
            points, previous_centres
        )
        run_sums.append(
            (
                (nearest == np.arange(len(centres), dtype=nearest.dtype)[:, None])
                * weights
            )
            @ point_stats
        )
    return np.vstack(run_sums)


def _bundle_sums(
    bundles: pa.RecordBatch, runs: list[tuple[np.ndarray, np.ndarray | None]]
) -> np.ndarray:
    return sum(_step_sums(batch, runs) for batch in deserialize_batches(bundles))


def _run_lloyd_iterations(
    points: DataFrame, initial_centres: list[np.ndarray], rows: int, seed: int
) -> list[_Solution]:
    """Run Lloyd's algorithm on all points until each run converges or hits ``MAX_ITERATIONS``, reinitialising empty clusters.

    A solution's cost is its within-cluster sum of squares, minus a constant shared by all solutions.
    """
    runs, solutions, width = (
        [(centres, None) for centres in initial_centres],
        [],
        initial_centres[0].shape[1] + 2,
    )
    serialized_df = checkpoint(serialize_batches(points.select("weight", "vector")))
    for iteration in range(1, MAX_ITERATIONS + 1):
        current_centres = [centres for centres, _ in runs]
        sums, runs = (
            _per_centre_sums(
                serialized_df, partial(_bundle_sums, runs=runs), current_centres, width
            ),
            [],
        )
        for centres, run_sums in zip(current_centres, sums, strict=True):
            coordinate_sums = run_sums[:, :-2]
            sizes = run_sums[:, -2]
            has_converged = run_sums[:, -1].sum() <= CONVERGENCE_TOLERANCE * rows
            means = coordinate_sums[sizes > 0] / sizes[sizes > 0, None]
            if len(means) < len(centres):
                runs.append(
                    (
                        *_init_centres(
                            points, [means], len(centres) - len(means), seed + iteration
                        ),
                        None,
                    )
                )
            elif has_converged or iteration == MAX_ITERATIONS:
                solutions.append(
                    _Solution(centres, sizes, -np.sum(coordinate_sums * means))
                )
                if not has_converged:
                    warnings.warn(
                        f"{len(centres)} clusters still moved after {MAX_ITERATIONS} steps",
                        stacklevel=3,
                    )
            else:
                runs.append((means, centres))
        if not runs:
            break
    return solutions


def _distance_sums(
    batch: pa.RecordBatch, probes: np.ndarray, solutions: list[np.ndarray]
) -> np.ndarray:
    """Return a (cluster, sample) matrix of weighted distance sums from each sampled point to the cluster's members."""
    points, weights = as_matrix(batch["vector"]), batch["weight"].to_numpy()
    membership = np.vstack(
        [_membership_matrix(points, weights, centres) for centres in solutions]
    ).astype(np.float32)
    points, probes = points.astype(np.float32), probes.astype(np.float32)
    sums = np.zeros((len(membership), len(probes)))
    for chunk in row_chunks(len(points), len(probes)):
        sums += membership[:, chunk] @ np.sqrt(squared_distances(points[chunk], probes))
    return sums


def _compute_silhouette_scores(
    points: DataFrame, probes: np.ndarray, solutions: list[_Solution]
) -> dict[int, float]:
    """Return the mean silhouette score per k over a uniform sample (``probes``), using distances to all rows."""
    all_centres = [solution.centres for solution in solutions]
    aggregate_batch = partial(_distance_sums, probes=probes, solutions=all_centres)
    distance_sums = _per_centre_sums(points, aggregate_batch, all_centres, len(probes))
    silhouettes = {}
    for (centres, sizes, _), sums in zip(solutions, distance_sums, strict=True):
        assignments = _nearest(probes, centres)
        is_assigned = assignments == np.arange(len(centres))[:, None]
        intra_distance = (sums * is_assigned).sum(axis=0) / np.maximum(
            sizes[assignments] - 1, 1
        )
        inter_distance = np.where(is_assigned, np.inf, sums / sizes[:, None]).min(
            axis=0
        )
        scores = np.where(
            sizes[assignments] > 1,
            (inter_distance - intra_distance)
            / np.maximum(intra_distance, inter_distance),
            0,
        )
        silhouettes[len(centres)] = float(scores.mean())
    return silhouettes
