from collections import Counter

import pytest

import corpus_pipeline
from stayrisk.llm.corpus import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower,
    generate_text,
    words,
)
from tests.llm.test_packing import count_gapless_sequences, reference_token_ids
from tests.llm.test_quality import make_labelled_text


@pytest.fixture
def data_dir(frame, tmp_path) -> str:
    labels = [(doc_id, make_labelled_text(doc_id)[1], 0) for doc_id in range(100, 300)]
    frame("doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(
    spark, documents, data_dir, tokenizer_path
):
    base_text = generate_text(9, 3000).replace("é", "e")
    rows = [
        (doc_id, make_labelled_text(doc_id)[0], "rare" if doc_id % 10 == 0 else "web")
        for doc_id in range(100, 400)
    ]
    rows += [
        (500, base_text, "web"),
        (501, base_text.capitalize(), "web"),
        (502, f"{base_text} kalo", "web"),
    ]
    docs_df = documents([*rows, *EDGE_CASE_TEXTS])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents([]).dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    quality_filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs

    def get_seeded_ids(stage_output) -> set[int]:
        return {row.doc_id for row in stage_output} & set(range(100, 600))

    high_quality_ids = {
        doc_id for doc_id in range(100, 400) if make_labelled_text(doc_id)[1]
    }
    assert get_seeded_ids(quality_filtered) == high_quality_ids | {500, 501, 502}
    assert get_seeded_ids(exact_deduped) == high_quality_ids | {501, 502}
    assert get_seeded_ids(near_deduped) == high_quality_ids | {501}
    assert Counter(lower(row.text) for row in exact_deduped) == Counter(
        {lower(row.text) for row in quality_filtered}
    )
    assert Counter(row.doc_id for row in mixed if row.source == "rare") == {
        id: 3 for id in high_quality_ids if id % 10 == 0
    }
    assert (
        abs(
            sum(len(words(row.text)) for row in mixed)
            - sum(len(words(row.text)) for row in near_deduped)
        )
        <= 1
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    token_count = sum(
        len(ids)
        for _, ids in reference_token_ids(tokenizer_path, [row[:2] for row in mixed])
    )
    assert (
        sum(row.length for row in packed) == token_count
        and count_gapless_sequences(packed, 2048) <= token_count / 2048 + 3
    )


def test_pipeline_handles_empty_corpus(spark, frame, data_dir):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.collect() == []
