"""Execution helpers: shared scratch space, checkpointing, bounded collects and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrisk.sources.folders import Folder

_checkpoint_lock = threading.Lock()


class RowLimitExceededError(ValueError):
    """Raised when a table that must be small, such as a model or a summary, exceeds its row limit."""


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    """This application's own folder below the shared one named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_root is None:
                if sc.master.split("[")[0] != "local":
                    raise RuntimeError(
                        "set spark.checkpoint.dir to a folder that every executor can reach"
                    )
                checkpoint_root = (
                    Folder(spark, tempfile.gettempdir())
                    .make_temporary(f"stayrisk-{uuid.uuid4().hex}")
                    .path
                )
            sc.setCheckpointDir(checkpoint_root)
        return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder on shared storage for the lifetime of the application."""
    return _get_checkpoint_folder(spark).make_temporary(f"scratch-{uuid.uuid4().hex}")


def get_or_create_scratch_folder(spark: SparkSession, name: str) -> Folder:
    """Like :func:`create_scratch_folder`, but reuse the folder for a given ``name`` within the application."""
    parent = _get_checkpoint_folder(spark)
    with _checkpoint_lock:
        return parent / name if parent.has(name) else parent.make_temporary(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that reads of wide tables benefit from column pruning."""
    return create_scratch_folder(df.sparkSession).write_table("rows", df)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise RowLimitExceededError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows in a way that lets the optimiser know it is small."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would over-coalesce based on data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently_by_key[K, T](
    spark: SparkSession, job: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Run ``job`` concurrently for each key and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(job, key) for key in keys]),
            strict=True,
        )
    )
