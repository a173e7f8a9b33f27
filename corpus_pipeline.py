"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return documents. Each result is materialized
to shared storage, so losing an executor recomputes at most part of one stage.

All stages treat null text as empty, process long texts without truncation, and return empty output for empty input.
Extra columns of any name are passed through until packing. Duplicate rows get the same classifier result and are
collapsed by exact deduplication, which prefers rows with a non-null id. A null source is treated as a separate
source, and texts with no words are dropped at the mixing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.llm import queries
from stayrisk.llm.corpus import read_corpus, materialize
from stayrisk.llm.exact_dedup import drop_exact_duplicates
from stayrisk.llm.quality_classifier import train_subword_classifier
from stayrisk.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return train_subword_classifier(
        docs, queries.read_training_labels(spark, sf_dir)
    ).keep(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, **queries.EXACT_DEDUP_OPTIONS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_OPTIONS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document appears zero to three times, with only its sampled words."""
    return (
        queries.build_weighted_mixture(docs)
        .documents()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. Repeated documents are packed once per occurrence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
