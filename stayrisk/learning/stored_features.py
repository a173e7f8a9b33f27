"""Labelled features materialised once in a columnar format for repeated counting, encoding and scoring.

Every pass over a table of seventy features copies each row cell by cell, several times. Here each Spark row is instead
a bundle of several thousand patients, with every feature dictionary-encoded as distinct values and per-row indices.
Counting and encoding then operate on the small dictionaries, and a filter on ``part`` skips whole bundles.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import LABEL, ENCOUNTER_ID, FeatureRoles
from stayrisk.functions.sql import with_expressions, is_in, quote, aggregate_by
from stayrisk.operators.matrices import row_chunks
from stayrisk.runtime import checkpoint

BUNDLE_ROWS = 2**14
# Number of Arrow batches to concatenate before splitting by part, so that small parts still get full bundles.
_BATCHES_PER_BUNDLE = 5
_CELL_COUNTS_SCHEMA = (
    "part int, feature string, number double, level binary, times bigint"
)

# Maps each feature to its dictionary values (including null) and per-row indices. Category levels are bytes.
Columns = Mapping[str, tuple[pa.Array, np.ndarray]]
# Builds a (column, row) matrix of model inputs.
Encoder = Callable[[Columns], np.ndarray]


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _serialize_features(features: pa.RecordBatch) -> bytes:
    arrays, sink = [], pa.BufferOutputStream()
    for column in features.columns:
        encoded = column.dictionary_encode(null_encoding="encode")
        indices = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        arrays += [encoded.dictionary, pa.array(indices)]
    batch = pa.record_batch(
        list(map(_to_single_list_array, arrays)),
        np.repeat(features.column_names, 2).tolist(),
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_features(content: pa.BinaryScalar) -> Columns:
    batch = pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    pairs = zip(batch.column_names[::2], batched(batch.columns, 2), strict=True)
    return {
        name: (dictionary.values, indices.values.to_numpy())
        for name, (dictionary, indices) in pairs
    }


def _bundle_batches(
    kept: Sequence[str], names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(
        pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_BUNDLE)
    ):
        part_ids = batch["part"].to_numpy()
        for row_indices in (
            np.flatnonzero(part_ids == part) for part in np.unique(part_ids)
        ):
            for bundle in (
                batch.take(row_indices[chunk])
                for chunk in row_chunks(len(row_indices), 1, BUNDLE_ROWS)
            ):
                yield pa.record_batch(
                    {
                        "part": bundle["part"][:1],
                        **{name: _to_single_list_array(bundle[name]) for name in kept},
                        "content": [
                            _serialize_features(
                                pa.record_batch(
                                    bundle.columns[1 + len(kept) :], list(names)
                                )
                            )
                        ],
                    }
                )


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_values(
        part: pa.Scalar, name: str, values: pa.Array, indices: np.ndarray
    ) -> pa.RecordBatch:
        def get_values_or_nulls(kind: pa.DataType) -> pa.Array:
            return values if values.type == kind else pa.nulls(len(values), kind)

        return pa.record_batch(
            {
                "part": pa.repeat(part, len(values)),
                "feature": pa.repeat(name, len(values)),
                "number": get_values_or_nulls(pa.float64()),
                "level": get_values_or_nulls(pa.binary()),
                "times": np.bincount(indices),
            }
        )

    for batch in batches:
        for part, content in zip(batch["part"], batch["content"], strict=True):
            yield pa.concat_batches(
                [
                    count_values(part, name, *column)
                    for name, column in _deserialize_features(content).items()
                ]
            )


@dataclass(frozen=True)
class StoredFeatures:
    """Dictionary-encoded feature bundles and their value counts.

    Each row of ``bundles`` holds its ``part``, one array per passthrough column, and the serialised features.
    ``kept`` maps the passthrough columns to their SQL types. ``cells`` holds value counts per feature and part.
    """

    roles: FeatureRoles
    kept: Mapping[str, str]
    bundles: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: FeatureRoles,
        part: str = "0",
        also_keep: Sequence[str] = (),
    ) -> Self:
        """Materialise the features of ``df`` in a single scan.

        ``part`` is a SQL expression for a row's fold or split. It must yield a non-null, low-cardinality integer.
        """
        passthrough_types = {
            name: dict(df.dtypes)[name] for name in (ENCOUNTER_ID, LABEL, *also_keep)
        }
        numeric_exprs = [f"double({quote(name)})" for name in roles.quantitative]
        nominal_exprs = [f"binary(string({quote(name)}))" for name in roles.nominal]
        feature_exprs = (
            f"{expr} AS _{i}" for i, expr in enumerate(numeric_exprs + nominal_exprs)
        )
        schema = ", ".join(
            [
                "part int",
                *(
                    f"{name} array<{dtype}>"
                    for name, dtype in passthrough_types.items()
                ),
                "content binary",
            ]
        )
        projected_df = df.selectExpr(
            f"int({part}) AS part", *passthrough_types, *feature_exprs
        )
        bundles_df = checkpoint(
            projected_df.mapInArrow(
                partial(_bundle_batches, list(passthrough_types), roles.names), schema
            )
        )
        counts_df = bundles_df.select("part", "content").mapInArrow(
            _count_cells, _CELL_COUNTS_SCHEMA
        )
        return cls(
            roles,
            passthrough_types,
            bundles_df,
            checkpoint(
                aggregate_by(counts_df, counts_df.columns[:-1], {"times": "sum(times)"})
            ),
        )

    @property
    def sparkSession(self) -> SparkSession:
        return self.bundles.sparkSession

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition on ``part``."""
        return replace(
            self,
            bundles=self.bundles.where(condition),
            cells=self.cells.where(condition),
        )

    def kept_rows(self) -> DataFrame:
        """Explode the bundles into rows of passthrough columns, without the features."""
        return self.bundles.selectExpr(f"inline(arrays_zip({', '.join(self.kept)}))")

    def cell_counts(self, columns: Sequence[str], kind: str) -> DataFrame:
        """Return the row count for each ``feature`` and ``value`` as ``times``.

        ``kind`` is the value type: 'double' for quantitative features or 'string' for nominal ones.
        """
        value_expr = {"double": "number", "string": "string(level)"}[kind]
        counts_df = with_expressions(
            self.cells.where(is_in("feature", columns)), {"value": value_expr}
        )
        return aggregate_by(counts_df, ["feature", "value"], {"times": "sum(times)"})

    def map_encoded(
        self,
        encoder: Encoder,
        map_fn: Callable[[dict[str, pa.Array], np.ndarray], pa.RecordBatch],
        schema: str,
        condition: str | None = None,
    ) -> DataFrame:
        """Apply ``map_fn`` to each bundle's passthrough columns and encoded matrix.

        ``condition`` is an optional SQL row filter on the encounter ID and label.
        """
        passthrough_cols = list(self.kept)

        def map_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *arrays, content, row_mask in (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            ):
                arrays, columns = [
                    array.values for array in arrays
                ], _deserialize_features(content)
                if row_mask.is_valid:
                    row_indices = np.flatnonzero(row_mask.values)
                    arrays = [array.take(row_indices) for array in arrays]
                    columns = {
                        name: (values, indices[row_indices])
                        for name, (values, indices) in columns.items()
                    }
                if len(arrays[0]):
                    yield map_fn(
                        dict(zip(passthrough_cols, arrays, strict=True)),
                        encoder(columns),
                    )

        mask_expr = (
            f"zip_with({ENCOUNTER_ID}, {LABEL}, ({ENCOUNTER_ID}, {LABEL}) -> ({condition}) IS TRUE)"
            if condition
            else "NULL"
        )
        masked_df = self.bundles.selectExpr(
            *passthrough_cols,
            "content",
            f"CAST({mask_expr} AS array<boolean>) AS _wanted",
        )
        return masked_df.mapInArrow(map_bundles, schema)

    def encoded_rows(
        self,
        encoder: Encoder,
        derived_cols: Mapping[
            str, tuple[str, Callable[[np.ndarray], pa.Array | np.ndarray]]
        ],
        condition: str | None = None,
    ) -> DataFrame:
        """Return the passthrough columns and columns derived from the encoded matrix.

        ``derived_cols`` maps each column name to its SQL type and the function that computes it from the matrix.
        """

        def build_batch(
            kept: dict[str, pa.Array], matrix: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                kept
                | {name: compute(matrix) for name, (_, compute) in derived_cols.items()}
            )

        dtypes = {
            **self.kept,
            **{name: dtype for name, (dtype, _) in derived_cols.items()},
        }
        return self.map_encoded(
            encoder,
            build_batch,
            ", ".join(f"{quote(name)} {dtypes[name]}" for name in dtypes),
            condition,
        )
