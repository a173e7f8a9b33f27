"""L2-regularised logistic regression, solved to convergence with Newton's method."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.functions.numeric import sigmoid
from stayrisk.functions.sql import with_expressions, literal, total
from stayrisk.learning.training_set import Block, TrainingSet
from stayrisk.learning.trees import EnsembleSize
from stayrisk.operators.matrices import row_chunks, sum_over_batches
from stayrisk.sources.folders import Folder

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-8.
STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    coefficients: list[float]

    kind = "logistic"

    def probability(self, inputs: Sequence[str]) -> str:
        terms = [
            f"{literal(weight)} * {value}"
            for weight, value in zip(self.coefficients, inputs, strict=True)
        ]
        return sigmoid(total([literal(self.intercept), *terms]))

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability, computed from ``features``, as ``output_col``."""
        return with_expressions(
            encoded_df,
            {
                output_col: self.probability(
                    [f"features[{i}]" for i in range(len(self.coefficients))]
                )
            },
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("logistic", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**folder.read_json("logistic"))


def _loss_and_derivatives(
    block: Block, beta: np.ndarray, label_weights: np.ndarray
) -> np.ndarray:
    """Return the block's weighted log loss, gradient and flattened Hessian, concatenated into one vector."""
    y = block.labels
    sample_weights = label_weights[block.labels]
    x = np.vstack([np.ones(len(y)), block.features.T])
    log_odds = beta @ x
    softplus = np.logaddexp(0, log_odds)
    p = np.exp(log_odds - softplus)
    gradient = x @ (sample_weights * (p - y))
    x *= np.sqrt(sample_weights * p * (1 - p))
    return np.concatenate(
        [[sample_weights @ (softplus - y * log_odds)], gradient, (x @ x.T).ravel()]
    )


@dataclass(frozen=True)
class Logistic:
    """Minimises the total weighted log loss plus ``penalty / 2`` times the sum of squared coefficients.

    One-hot columns and derived sums are collinear, so gradient methods need hundreds of passes over the data.
    With about a hundred columns the Hessian is cheap to aggregate, and Newton's method converges in a few passes.
    Coefficients are initialised to zero, where curvature is highest, so steps undershoot rather than overshoot.
    """

    penalty: float = 1.0
    balanced: bool = True

    def resized(self, size: EnsembleSize) -> Self:
        return self

    def fit(self, train: TrainingSet) -> LogisticModel:
        blocks_df = train.blocks()
        label_weights = np.array(
            train.counts.balanced_weights if self.balanced else (1, 1)
        )
        beta = np.zeros(1 + blocks_df.select("width").first().width)

        def evaluate_objective(candidate_beta: np.ndarray) -> np.ndarray:
            def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
                return sum(
                    _loss_and_derivatives(
                        Block(labels[chunk], features[chunk]),
                        candidate_beta,
                        label_weights,
                    )
                    for labels, features in map(Block.unpack, batch.to_pylist())
                    for chunk in row_chunks(*features.shape, entries=2**17)
                )

            return sum_over_batches(
                blocks_df,
                evaluate_batch,
                1 + len(candidate_beta) + len(candidate_beta) ** 2,
            )

        intercept, *coefficients = self._minimise(evaluate_objective, beta).tolist()
        return LogisticModel(intercept, coefficients)

    def _minimise(
        self, measure: Callable[[np.ndarray], np.ndarray], beta: np.ndarray
    ) -> np.ndarray:
        """Run Newton's method from ``beta``, halving any step that increases the loss."""
        size = len(beta)
        ridge = np.append(0.0, np.full(size - 1, self.penalty))
        step = np.zeros(size)
        best_loss = np.inf
        for _ in range(MAX_ITERATIONS):
            candidate_beta = beta - step
            sums = measure(candidate_beta)
            loss = sums[0] + ridge @ candidate_beta**2 / 2
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            beta, best_loss = candidate_beta, loss
            hessian = sums[1 + size :].reshape(size, size) + np.diag(ridge)
            step = np.linalg.solve(hessian, sums[1 : 1 + size] + ridge * beta)
            if np.abs(step).max() < STEP_TOLERANCE:
                return beta - step
        raise ArithmeticError(
            f"logistic regression did not converge in {MAX_ITERATIONS} passes"
        )
