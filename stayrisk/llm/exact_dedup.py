"""Exact deduplication using Patricia tries over the full texts to select a canonical record for each text.

Length and hash are used only for partitioning; texts are compared byte by byte. Identical texts within a batch are
pre-aggregated into one group, identified by the ``parcel`` column. Each group's text is shuffled without its member
list, and the result is joined back on ``parcel``. Hot texts that would still skew a task are salted across several
tries, and their partial results are merged in a second stage.
"""

import hashlib
from functools import partial, reduce
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayrisk.llm.arrays import Batches, split_text_batches
from stayrisk.llm.corpus import (
    document_id,
    filter_documents,
    materialize,
    text_key,
    text_or_empty,
)
from stayrisk.llm.radix_trie import RadixTrie
from stayrisk.runtime import (
    collect_bounded,
    create_small_dataframe,
    get_partition_count,
)

type Keep = Literal["smallest", "largest"]

_TEXT_GROUPS_SCHEMA = "text binary, members array<struct<doc_id: long, text_key: long>>"
_REQUEST_COLUMNS = ("text", "parcel", "identifier", "copies")
_REQUEST_BYTES = 64
# A response holds either the canonical record or a spilled request with a new target partition (`route`).
_RESPONSE_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "text": pa.binary(),
        "parcel": pa.int64(),
        "identifier": pa.int64(),
        "copies": pa.int64(),
        "owning_parcel": pa.int64(),
        "sha256": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fold_case: bool = False,
    trie_bytes: int = 2**26,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, sha256, text_key`` for every row of ``docs``.

    Among identical texts (after ASCII lowercasing if ``fold_case``), the row with the smallest or largest id is kept.
    Each trie is limited to roughly ``trie_bytes`` of memory; subtrees over the limit are spilled to shared storage
    and processed in separate tries in a later pass.

    Null texts are treated as empty, and long texts are compared in full. Duplicate rows are all counted, and exactly
    one row per group is ``kept``. A row with a null id is kept only if every id in its group is null. Other columns
    are ignored, and empty input produces empty output.
    """
    # Tries keep the smallest identifier, so keeping the largest uses bitwise NOT to reverse the id order.
    apply_id_order = {"smallest": lambda column: column, "largest": F.bitwise_not}[keep]
    grouped = docs.select(document_id(), text_key(), text_or_empty()).mapInArrow(
        partial(_group_by_text, fold_case), _TEXT_GROUPS_SCHEMA
    )
    members = F.transform(
        "members",
        lambda member: F.struct(
            member.doc_id.isNull().alias("nameless"),
            apply_id_order(member.doc_id).alias("identifier"),
            member.alias("row"),
        ),
    )
    text_groups = materialize(
        grouped.select(
            F.monotonically_increasing_id().alias("parcel"),
            F.xxhash64(F.length("text"), F.xxhash64("text")).alias("address"),
            (F.length("text") + _REQUEST_BYTES).alias("bytes"),
            F.sort_array(members).alias("members"),
            "text",
        )
    )
    resolved_groups = text_groups.select("parcel", "members").join(
        _find_canonical_records(text_groups, trie_bytes), "parcel"
    )
    return resolved_groups.select(
        "*", F.posexplode("members").alias("place", "member")
    ).select(
        "member.row.doc_id",
        apply_id_order(F.col("identifier")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.expr("parcel = owning_parcel AND place = 0").alias("kept"),
        "sha256",
        "member.row.text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, keep, fold_case))


def _group_by_text(fold_case: bool, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 2**24):
        texts = (
            pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
        ).dictionary_encode()
        group_ids = texts.indices.to_numpy()
        rows = (
            batch.select(["doc_id", "text_key"])
            .take(np.argsort(group_ids))
            .to_struct_array()
        )
        members = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(group_ids))), rows
        )
        yield pa.record_batch(
            {"text": texts.dictionary.cast(pa.binary()), "members": members}
        )


def _find_canonical_records(text_groups: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the canonical record's identifier and group id, and the text's total row count, for each text group."""
    spark = text_groups.sparkSession
    total_bytes = text_groups.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(get_partition_count(spark), total_bytes // max(trie_bytes // 2, 2**20))
    query_tries = partial(_consult_tries, tasks=tasks, trie_bytes=trie_bytes)

    # Fewer than `tasks` keys can exceed the average bytes per task, which bounds the collect.
    key_stats = text_groups.groupBy("address").agg(
        F.sum("bytes").alias("bytes"), F.ceil(F.sqrt(F.count("*"))).alias("salts")
    )
    hot_keys_df = key_stats.where(
        (F.col("bytes") > total_bytes / tasks) & (F.col("salts") > 1)
    ).drop("bytes")
    hot_keys = collect_bounded(hot_keys_df, tasks, "hot texts")
    salts = F.broadcast(
        create_small_dataframe(spark, hot_keys, "address long, salts long")
    )
    requests = text_groups.join(salts, "address", "left").withColumns(
        {
            "identifier": F.col("members")[0].identifier,
            "copies": F.size("members").cast("long"),
        }
    )
    partial_results = query_tries(
        requests, F.xxhash64("address", F.pmod(F.xxhash64("parcel"), "salts"))
    )
    if not hot_keys:
        return partial_results

    merge_requests = text_groups.join(salts, "address").join(
        partial_results.where("parcel = owning_parcel"), "parcel"
    )
    result = F.struct(*partial_results.drop("parcel").columns)
    merged = query_tries(merge_requests, F.col("address")).select(
        F.col("parcel").alias("owning_parcel"), result.alias("final")
    )
    return partial_results.join(merged, "owning_parcel", "left").select(
        "parcel", F.inline(F.array(F.coalesce("final", result)))
    )


def _consult_tries(
    requests: DataFrame, address: Column, tasks: int, trie_bytes: int
) -> DataFrame:
    """Partition requests by ``address`` and resolve them with one trie per partition, repeating for spilled subtrees."""
    requests = requests.select(
        F.pmod(address, F.lit(tasks)).alias("route"), *_REQUEST_COLUMNS
    )
    results = []
    while not results or not requests.isEmpty():
        partitioned = requests.repartitionById(tasks, F.col("route").cast("int"))
        responses = materialize(
            partitioned.mapInArrow(
                partial(_resolve_duplicates, trie_bytes, tasks),
                from_arrow_schema(_RESPONSE_SCHEMA),
            )
        )
        results.append(responses.where("route IS NULL").drop("route", "text"))
        requests = responses.where("route IS NOT NULL").select(
            "route", *_REQUEST_COLUMNS
        )
    return reduce(DataFrame.unionByName, results)


def _resolve_duplicates(trie_bytes: int, tasks: int, batches: Batches) -> Batches:
    trie = RadixTrie(trie_bytes)
    for batch in split_text_batches(batches):
        spilled = []
        for request in batch.to_pylist():
            sort_key = (
                request["identifier"] is None,
                request["identifier"],
                request["parcel"],
            )
            subtree = trie.insert(
                request["text"], sort_key, request["copies"], request["parcel"]
            )
            if subtree is not None:
                spilled.append(
                    request
                    | {
                        "route": xxhash.xxh3_64_intdigest(subtree, request["route"])
                        % tasks
                    }
                )
        yield pa.RecordBatch.from_pylist(spilled, _RESPONSE_SCHEMA)
    terminals = (
        (hashlib.sha256(text).digest(), *terminal.smallest[1:], terminal)
        for text, terminal in trie.items()
    )
    responses = (
        {
            "parcel": group_id,
            "identifier": canonical_id,
            "copies": terminal.copies,
            "owning_parcel": canonical_group_id,
            "sha256": digest,
        }
        for digest, canonical_id, canonical_group_id, terminal in terminals
        for group_id in terminal.senders
    )
    for rows in batched(responses, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _RESPONSE_SCHEMA)
