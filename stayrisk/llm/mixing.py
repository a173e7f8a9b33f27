"""Mix sources to target weights by sampling fixed-length blocks of words. All row processing uses Spark SQL.

1. The documents of each source are concatenated and split into blocks.
2. Each output shard samples a source for each of its slots. The multinomial draws are conditioned on each source's
   total block count, so randomness affects its distribution across shards but never violates its target or cap.
3. A permutation keyed by source and epoch maps a source's n-th draw to a block index. Blocks are therefore sampled
   without replacement within each epoch.
4. The slots are joined to the blocks on that index.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import (
    document_id,
    deduplicate_by_key,
    materialize,
    text_key,
    text_or_empty,
)
from stayrisk.llm.permutation import permute
from stayrisk.operators.ordering import running_totals
from stayrisk.runtime import (
    collect_bounded,
    create_small_dataframe,
    get_partition_count,
)

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_SOURCES = 1_000_000

_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, quota long, first_ticket long, tickets long"
_TICKETS_PER_ROW = 2**14
_WORD_WITH_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Mixture:
    """A mixture sampled from ``docs``.

    ``spans`` defines the mixture: ``shard, slot, epoch, row_no, doc_id, start, length`` map each slot to the document
    word ranges that fill it. ``sizes`` has one row per input row, keyed by ``row_no``.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per input row; ``taken`` includes repeats."""
        sampled_words = self.spans.groupBy("row_no").agg(F.sum("length").alias("taken"))
        return self.sizes.join(sampled_words, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with ``text`` limited to the sampled words."""
        sampled = self.spans.groupBy("row_no", "epoch").agg(
            F.sum("length").alias("taken"),
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
        )
        keyed_spans = sampled.join(self.sizes, "row_no").select(
            F.struct("doc_id", "text_key", "source").alias("key"),
            F.expr("if(taken < size, spans, NULL) AS spans"),
        )
        rows = deduplicate_by_key(
            self.docs, F.struct(document_id(), text_key(), _source_column())
        ).join(keyed_spans, "key")
        text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
            _extract_spans(F.col("row.text"), F.col("spans"))
        )
        return rows.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the word count of ``docs``, allocated across ``source`` values by ``weights``.

    ``weights`` is a mapping, or a callable that builds one from the sources (at most ``MAX_SOURCES``, sorted by code
    point, null last). Omitted sources have zero weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources. A source's last block is truncated to meet its target
    word count exactly. The result is deterministic for given rows and ``seed``, regardless of order or partitioning.

    Null is treated as a separate source. Null texts and texts without words have size zero and are never sampled;
    long texts span multiple blocks. Every row counts as a document, including duplicates and rows with null ids.
    Empty input produces an empty mixture. Other columns may have any name and appear only in
    :meth:`Mixture.documents`.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_WITH_SPACE_PATTERN))
        .cast("long")
        .alias("size")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    sizes = materialize(
        docs.select(row_no, document_id(), text_key(), _source_column(), word_count)
    )
    source_sizes = dict(
        collect_bounded(sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    plan_rows, num_slots = _build_sampling_plan(
        source_sizes, weights, budget, max_epochs, block_words
    )
    plan = create_small_dataframe(docs.sparkSession, plan_rows, _PLAN_SCHEMA)
    sizes = sizes.join(F.broadcast(plan), sizes.source.eqNullSafe(plan.source)).drop(
        plan.source
    )

    sampled_blocks = _sample_blocks(
        _sample_sources(plan, num_slots, shard_blocks, seed), plan, block_words, seed
    )
    spans = sampled_blocks.join(
        _split_into_blocks(sizes, block_words, seed), ["source_no", "block"]
    ).where("offset < words")
    length = F.least("length", F.expr("words - offset")).alias("length")
    return Mixture(
        docs,
        sizes,
        spans.select("shard", "slot", "epoch", "row_no", "doc_id", "start", length),
    )


def allocate_with_caps(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    allocations = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        allocations[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _build_sampling_plan(
    source_sizes: Mapping[Source, int],
    weights: Weights,
    budget: float,
    max_epochs: float,
    block_words: int,
) -> tuple[list[tuple], int]:
    """Return one row per source with its target and number of blocks to sample (``tickets``), and the block total."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    if min([budget, max_epochs, *weights.values()]) < 0:
        raise ValueError("weights, budget and max_epochs cannot be negative")
    targets = allocate_with_caps(
        Fraction(budget) * sum(source_sizes.values()),
        [Fraction(weights.get(source, 0)) for source in sources],
        [Fraction(max_epochs) * source_sizes[source] for source in sources],
    )
    rows, total_blocks = [], 0
    for source_no, (source, target) in enumerate(zip(sources, targets, strict=True)):
        full_epochs, remaining_words = divmod(
            round(target), max(1, source_sizes[source])
        )
        num_blocks = full_epochs * math.ceil(
            source_sizes[source] / block_words
        ) + math.ceil(remaining_words / block_words)
        rows.append(
            (
                source,
                source_no,
                source_sizes[source],
                float(target),
                round(target),
                total_blocks,
                num_blocks,
            )
        )
        total_blocks += num_blocks
    return rows, total_blocks


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans (``start, length``) in each ``block``, with their ``offset`` within the block."""
    with_sort_key = sizes.where("size > 0").select(
        "row_no",
        "doc_id",
        "source_no",
        "size",
        F.xxhash64(F.lit(seed), "doc_id", "text_key").alias("lot"),
    )
    doc_offsets = running_totals(
        with_sort_key, ["source_no"], ["lot", "row_no"], ["size"]
    )
    doc_offsets = doc_offsets.selectExpr(
        "*", "size_running - size AS begin", "size_running AS end"
    )
    doc_blocks = doc_offsets.selectExpr(
        "*",
        f"explode(sequence(begin div {block_words}, (end - 1) div {block_words})) AS block",
    )
    return doc_blocks.withColumn(
        "first", F.expr(f"greatest(begin, block * {block_words})")
    ).selectExpr(
        "source_no",
        "block",
        "row_no",
        "doc_id",
        f"first % {block_words} AS offset",
        "first - begin AS start",
        f"least(end, (block + 1) * {block_words}) - first AS length",
    )


def _sample_sources(
    plan: DataFrame, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly assign the planned draws to slots, and return the draw count and slots per shard and source."""
    draw_ranges = plan.where("tickets > 0").selectExpr(
        "source_no",
        "first_ticket + tickets - 1 AS last",
        f"explode(sequence(first_ticket, first_ticket + tickets - 1, {_TICKETS_PER_ROW})) AS first",
    )
    draws = draw_ranges.repartition(
        get_partition_count(plan.sparkSession), "first"
    ).selectExpr(
        "source_no",
        f"explode(sequence(first, least(last, first + {_TICKETS_PER_ROW} - 1))) AS ticket",
    )
    assignments = draws.select(
        "source_no",
        permute(F.col("ticket"), F.lit(max(1, num_slots)), F.lit(seed)).alias("slot"),
    )
    return materialize(
        assignments.groupBy(
            F.expr(f"slot div {shard_blocks}").alias("shard"), "source_no"
        ).agg(
            F.count("*").alias("draws"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )


def _sample_blocks(
    draw_counts: DataFrame, plan: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the source ``block`` assigned to each slot and the number of ``words`` to take from it."""
    cumulative_counts = running_totals(
        draw_counts, ["source_no"], ["shard"], ["draws"]
    ).join(F.broadcast(plan), "source_no")
    num_blocks_sql = f"((source_size + {block_words} - 1) div {block_words})"
    draws = cumulative_counts.select(
        "*", F.posexplode("slots").alias("nth", "slot")
    ).withColumns(
        {
            "epoch": F.expr(f"(draws_running - draws + nth) div {num_blocks_sql}"),
            "turn": F.expr(f"(draws_running - draws + nth) % {num_blocks_sql}"),
            "full_blocks": F.expr(f"source_size div {block_words}"),
        }
    )
    # A source's partial block stays last in every epoch, so the word count preceding any draw is known.
    permuted_block = permute(
        F.col("turn"),
        F.col("full_blocks"),
        F.xxhash64(F.lit(seed), "source_no", "epoch"),
    )
    num_words_sql = f"least({block_words}, least(source_size, quota - epoch * source_size) - turn * {block_words})"
    return draws.select(
        "shard",
        "slot",
        "source_no",
        "epoch",
        F.expr(num_words_sql).alias("words"),
        F.when(F.expr("turn < full_blocks"), permuted_block)
        .otherwise(F.col("turn"))
        .alias("block"),
    )


def _extract_spans(text: Column, spans: Column) -> Column:
    """Extract the words of ``text`` covered by ``spans``, preserving each word's trailing whitespace."""

    def concat_spans(words: Column) -> Column:
        slices = F.transform(
            spans,
            lambda span: F.slice(
                words, (span.start + 1).cast("int"), span.length.cast("int")
            ),
        )
        return F.array_join(F.flatten(slices), "")

    # Bind the words to a lambda argument so the text is split once rather than once per span.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(_WORD_WITH_SPACE_PATTERN), 0)),
        concat_spans,
    )[0]
