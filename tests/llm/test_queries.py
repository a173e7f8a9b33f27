"""Test the built-in queries on the provided tables against SQL, Python references or held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayrisk.llm import queries, queries_sql
from stayrisk.llm.__main__ import main
from stayrisk.llm.training_shards import read_sequences
from tests.llm.support import load_document_texts, to_sorted_tuples, words
from tests.llm.test_credentials import find_high_confidence_spans
from tests.llm.test_packing import count_gapless_sequences, reference_token_ids
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import reference_components
from tests.llm.test_suffix_tree import ReferenceSuffixTree, assert_scores


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def load_held_out_labels(data_dir: str) -> dict[int, int]:
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row["quality"] for row in labels if fold(row["doc_id"], 3) == 1
    }


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.url_verdicts, "pages", queries_sql.URL_VERDICTS_SQL),
        (queries.exact_copies, "documents", queries_sql.EXACT_DEDUP_SQL),
    ],
    ids=["url_verdicts", "exact_copies"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, table, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    actual = query(spark, medium_dir)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns and to_sorted_tuples(
        actual.collect()
    ) == to_sorted_tuples(expected.fetchall())


def test_packed_sequences_and_training_order(spark, medium_dir, tokenizer_path):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk := np.array(token_ids[start : start + 2048], "<u4")),
            zlib.crc32(chunk),
        )
        for doc_id, token_ids in reference_token_ids(
            tokenizer_path, load_document_texts(medium_dir)
        )
        for start in range(0, len(token_ids), 2048)
    ]
    packed = queries.packed_sequences(spark, medium_dir).collect()
    n_tokens = sum(row[3] for row in expected)
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    assert count_gapless_sequences(packed, 2048) <= math.ceil(n_tokens / 2048) + 1
    index = queries.training_order(spark, medium_dir).collect()
    assert (len(index), sum(row.n_tokens for row in index)) == (
        math.ceil(n_tokens / 2048),
        n_tokens,
    )


def test_secret_findings(spark, medium_dir):
    texts = dict(load_document_texts(medium_dir))
    actual = queries.secret_findings(spark, medium_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = find_high_confidence_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_language_model_scores_beat_unigrams_on_held_out_texts(spark, medium_dir):
    rows = load_document_texts(medium_dir)
    actual = queries.language_model_scores(spark, medium_dir).collect()
    reference = ReferenceSuffixTree(text for doc_id, text in rows if fold(doc_id, 10))
    assert_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        reference,
        rows,
    )
    assert all(
        (row.held_out, row.train_tokens)
        == (fold(row.doc_id, 10) == 0, reference.totals[()])
        for row in actual
    )
    assert sum(row.score - 0.95 * row.base_score for row in actual if row.held_out) > 0


def test_quality_verdicts(spark, medium_dir):
    actual = queries.quality_verdicts(spark, medium_dir).collect()
    labels = load_held_out_labels(medium_dir)
    expected = (
        (doc_id, *reference_statistics(text))
        for doc_id, text in load_document_texts(medium_dir)
    )
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)
    held_out = [row for row in actual if row.doc_id in labels]
    assert (
        np.mean(
            [
                row.kept == (labels[row.doc_id] and not row.base_failed)
                for row in held_out
            ]
        )
        >= 0.98
    )


def test_cli_writes_readable_training_shards(spark, small_dir, tmp_path):
    assert (
        main(["training-order", small_dir, "--output", str(tmp_path), "--key", "7"])
        == 0
    )
    assert {len(token_ids) for token_ids in read_sequences(str(tmp_path))} == {2048}


def test_near_duplicates_match_reference(spark, medium_dir):
    expected = (
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(
            load_document_texts(medium_dir)
        )
    )
    assert to_sorted_tuples(
        queries.near_copies(spark, medium_dir).collect()
    ) == to_sorted_tuples(expected)


def test_source_mix(spark, medium_dir):
    actual = queries.source_mix(spark, medium_dir).collect()
    sampled_tokens = Counter()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        (doc_id, len(words(text))) for doc_id, text in load_document_texts(medium_dir)
    )
    for row in actual:
        sampled_tokens[row.source, row.source_size, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert all(
        abs(total - target) <= 0.5 for (_, _, target), total in sampled_tokens.items()
    )
    assert sum(target for *_, target in sampled_tokens) == pytest.approx(
        sum(row.size for row in actual)
    )
    sources = [
        ((5, 2, 1)[i % 3], size, target)
        for i, (_, size, target) in enumerate(sorted(sampled_tokens))
    ]
    scale = max(target / weight for weight, _, target in sources)
    assert all(
        target == pytest.approx(min(3 * size, scale * weight))
        for weight, size, target in sources
    )


def test_quality_scores_are_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    actual = sorted(queries.quality_scores(spark, medium_dir).collect())
    labels = load_held_out_labels(medium_dir)
    assert all(
        (row.held_out, row.predicted) == (fold(row.doc_id, 3) == 1, row.score >= 0.5)
        for row in actual
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in actual
                if row.doc_id in labels
            ]
        )
        >= 0.98
    )

    table = pq.read_table(f"{medium_dir}/labels.parquet")
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in labels)}
        for row in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, table.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == actual


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.quality_verdicts, queries.language_model_scores],
)
def test_saved_model_reproduces_scores_on_unlabelled_subset(
    spark, small_dir, tmp_path, query
):
    expected_by_id = {
        row.doc_id: row
        for row in query(spark, small_dir, output=f"{tmp_path}/model").collect()
    }
    subset = pq.read_table(f"{small_dir}/documents.parquet").slice(50, 30)
    pq.write_table(subset, tmp_path / "documents.parquet")
    actual = query(spark, str(tmp_path), model=f"{tmp_path}/model").collect()
    assert sorted(actual) == sorted(
        expected_by_id[doc_id] for doc_id in subset["doc_id"].to_pylist()
    )
