"""Corpus table schemas and helpers shared by all document operators."""

import contextlib
import string
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.operators.ordering import first_per_key
from stayrisk.runtime import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Hash the text to distinguish rows that have a duplicate or null ID but different text."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialize(df: DataFrame, effort: int = 3) -> DataFrame:
    """Checkpoint ``df`` to shared storage at Zstandard level ``effort``, so all reads and retries see the same rows."""
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": effort,
        "parquet.block.size": 2**25,
    }
    df.write.options(**options).parquet(path)
    _trim_native_heap(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize ``dfs`` in sequence and union them, so only one DataFrame's shuffle files are on disk at a time."""
    materialized = []
    for df in dfs:
        # Spark deletes shuffle files when the JVM garbage-collects their plan, which is retained until the next query.
        df.sparkSession.range(0).collect()
        df.sparkSession._jvm.System.gc()
        materialized.append(materialize(df))
    return reduce(DataFrame.unionByName, materialized)


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if it supports the command.

    Over many jobs, JIT compilation of the planner leaves a few hundred megabytes held by the C allocator. This
    memory is unused but still counts against the container limit.
    """
    jvm = spark._jvm
    # The MBean server's implementation class is not public, so look up the method on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    with contextlib.suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one document per ``key``, with all its columns in the struct ``row``."""
    return _deduplicate_rows(_with_join_key(docs, key))


def filter_documents(
    docs: DataFrame, verdicts: DataFrame, max_broadcast_keys: int = 2**21
) -> DataFrame:
    """Filter and deduplicate ``docs`` according to ``verdicts`` (``doc_id, text_key, kept`` for each row).

    If at most ``max_broadcast_keys`` documents are rejected or duplicated, their keys are broadcast and the other
    documents are not shuffled. Otherwise, all documents are shuffled once for the join. The result is the same.
    """
    by_key = verdicts.groupBy(F.struct("doc_id", "text_key").alias("key"))
    affected = materialize(
        by_key.agg(F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS n")).where(
            "n > 1 OR NOT kept"
        )
    )
    keyed_df = _with_join_key(docs, F.struct(document_id(), text_key()))
    if affected.count() > max_broadcast_keys:
        return (
            _deduplicate_rows(keyed_df)
            .join(affected.where("NOT kept"), "key", "left_anti")
            .select("row.*")
        )
    unaffected = keyed_df.join(F.broadcast(affected), "key", "left_anti")
    if (duplicate_keys := affected.where("kept")).isEmpty():
        return unaffected.select("row.*")
    return unaffected.unionByName(
        _deduplicate_rows(
            keyed_df.join(F.broadcast(duplicate_keys), "key", "left_semi")
        )
    ).select("row.*")


def _with_join_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pair each row with the struct ``key``, made nullable like stored keys to avoid a cast and reshuffle on join."""
    nullable_type = docs.select(key).schema[0].dataType.toNullable()
    return docs.select(key.cast(nullable_type).alias("key"), F.struct("*").alias("row"))


def _deduplicate_rows(keyed_df: DataFrame) -> DataFrame:
    return first_per_key(
        keyed_df, ["key"], [F.col("row").dropFields("text").cast("string")]
    )
