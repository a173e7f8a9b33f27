"""Jobs that apply the operators to the corpus tables with production settings.

A job that fits a model saves it when given an ``output`` folder. Passing that folder as ``model`` loads the saved model
instead of fitting a new one, so another corpus needs no labels and gets comparable scores.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.llm.corpus import read_corpus
from stayrisk.llm.credentials import STRONG_DETECTORS, scan_secrets
from stayrisk.llm.exact_dedup import find_exact_duplicates
from stayrisk.llm.mixing import Mixture, mix_sources
from stayrisk.llm.packing import tokenize_and_chunk, pack_chunks
from stayrisk.llm.quality_classifier import SubwordClassifier, train_subword_classifier
from stayrisk.llm.quality_rules import (
    QualityRegression,
    apply_quality_rules,
    train_quality_regression,
)
from stayrisk.llm.simhash import find_near_duplicates
from stayrisk.llm.suffix_tree import SuffixTreeModel, fit_suffix_tree
from stayrisk.llm.symbol_blocks import build_symbol_blocks
from stayrisk.llm.tokens import get_tokenizer_path
from stayrisk.llm.training_shards import write_training_shards
from stayrisk.llm.url_filter import RULE_SCHEMA, apply_url_rules
from stayrisk.runtime import create_scratch_folder, create_small_dataframe
from stayrisk.sources.versions import get_latest_version, publish

# Filter rules for crawled pages, as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def held_out(n_folds: int, fold: int) -> Column:
    """Flag holdout rows: ``doc_id`` is null, or the CRC-32 of its string form modulo ``n_folds`` equals ``fold``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    ).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for training, holding out one of three folds for evaluation."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~held_out(3, 1)).select(
        "doc_id", F.col("quality").alias("label")
    )


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with cyclic weights 5, 2, 1, a word budget equal to the corpus size and at most three epochs each."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        budget=1,
        max_epochs=3,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` to a training sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _load_or_fit[Model: (SubwordClassifier, QualityRegression, SuffixTreeModel)](
    spark: SparkSession,
    model_class: type[Model],
    model: str | None,
    output: str | None,
    fit: Callable[[], Model],
) -> Model:
    fitted_model = (
        model_class.load(get_latest_version(spark, model)) if model else fit()
    )
    if output:
        with publish(spark, output) as version:
            fitted_model.save(version)
    return fitted_model


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_plan(read_corpus(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of the strong (high-confidence) matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind, *_ in STRONG_DETECTORS
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each document with a suffix tree model trained on nine of ten folds, alongside a unigram baseline."""
    blocks = build_symbol_blocks(read_corpus(spark, data_dir), trains=~held_out(10, 0))
    tree = _load_or_fit(
        spark, SuffixTreeModel, model, output, lambda: fit_suffix_tree(blocks)
    )
    return tree.score(blocks).select(
        "doc_id",
        held_out(10, 0),
        "n_tokens",
        "n_known",
        F.lit(tree.training_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir), **EXACT_DEDUP_OPTIONS
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute quality metrics and flag the documents that pass both the word rules and the calibrated regression."""
    docs = read_corpus(spark, data_dir)

    def fit() -> QualityRegression:
        return train_quality_regression(docs, read_training_labels(spark, data_dir))

    return apply_quality_rules(
        docs, _load_or_fit(spark, QualityRegression, model, output, fit)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking SimHash fingerprints within Hamming distance 4."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), **NEAR_DEDUP_OPTIONS
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mixture."""
    return build_weighted_mixture(read_corpus(spark, data_dir)).usage()


def training_order(
    spark: SparkSession, data_dir: str, output: str | None = None, key: int = 0
) -> DataFrame:
    """Write all tokens as shuffled binary shards to ``output`` (default: a scratch folder) and return their index."""
    docs = read_corpus(spark, data_dir)
    output_dir = output or create_scratch_folder(spark).path
    return write_training_shards(
        docs, output_dir, get_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, key=key
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each document's probability of good quality with the subword classifier."""
    docs = read_corpus(spark, data_dir)

    def fit() -> SubwordClassifier:
        return train_subword_classifier(docs, read_training_labels(spark, data_dir))

    return (
        _load_or_fit(spark, SubwordClassifier, model, output, fit)
        .score(docs)
        .select(
            "doc_id",
            held_out(3, 1),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )
