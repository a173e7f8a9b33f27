import re

import pytest
from pyspark.sql import functions as F

from stayrisk.llm.corpus import document_id, filter_documents, materialize, text_key
from stayrisk.llm.mixing import mix_sources
from tests.llm.support import EDGE_CASE_TEXTS, to_sorted_tuples


def make_verdicts(docs_df):
    return docs_df.select(
        document_id(), text_key(), F.expr("doc_id IS NULL OR doc_id % 2 = 0 AS kept")
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_filter_returns_same_rows_with_and_without_broadcast(
    documents, as_if_large, max_broadcast_keys
):
    rows = [*EDGE_CASE_TEXTS, *[(20, "stays once")] * 30, *[(21, "goes")] * 30]
    docs_df = documents(rows)
    filtered_df = filter_documents(docs_df, make_verdicts(docs_df), max_broadcast_keys)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples({row for row in rows if (row[0] or 0) % 2 == 0})


def count_full_row_shuffles(df, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out))


def test_text_is_shuffled_at_most_once_and_never_by_broadcast_filter(
    documents, as_if_large, capsys
):
    docs_df = materialize(
        documents([(doc_id, f"text {doc_id}", "web") for doc_id in range(10)])
    )
    assert (
        count_full_row_shuffles(
            filter_documents(docs_df, make_verdicts(docs_df)), capsys
        )
        == 0
    )
    assert (
        count_full_row_shuffles(
            filter_documents(docs_df, make_verdicts(docs_df), max_broadcast_keys=0),
            capsys,
        )
        == 1
    )
    assert (
        count_full_row_shuffles(mix_sources(docs_df, {"web": 1}).documents(), capsys)
        == 1
    )
