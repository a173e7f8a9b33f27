"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stayrisk.streaming import jobs, jobs_sql
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_stay,
    make_arrow_table,
)

STREAMS = [
    (
        jobs.stream_score_route,
        jobs_sql.FINAL_WORKLIST,
        "discharge_feed",
        ["code_lines", "model_terms"],
    ),
    (jobs.stream_cohort_upsert, jobs_sql.FINAL_COHORT, "encounters", []),
    (jobs.stream_flag_rate, jobs_sql.WEEKLY_FLAG_RATES, "live_scores", ["encounters"]),
]


@pytest.mark.parametrize(
    ("job", "sql", "feed", "static"), STREAMS, ids=[stream[2] for stream in STREAMS]
)
def test_stream_matches_batch_after_late_files_duplicates_and_crash(
    spark, small_dir, tmp_path, monkeypatch, job, sql, feed, static
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    for name in static:
        append_parquet_file(
            data_dir, name, pq.read_table(f"{small_dir}/{name}.parquet")
        )
    rows = pq.read_table(f"{small_dir}/{feed}.parquet")
    append_parquet_file(data_dir, feed, rows[len(rows) // 3 :])
    assert_same_rows(job(spark, str(data_dir), output_dir), run_sql(data_dir, sql))

    original_upsert = jobs.KeyedTable.upsert

    def upsert_then_crash(table, batch_df):
        original_upsert(table, batch_df)
        raise OSError("made-up crash before the batch is committed")

    append_parquet_file(data_dir, feed, rows[: len(rows) // 2])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(jobs.KeyedTable, "upsert", upsert_then_crash)
        job(spark, str(data_dir), output_dir)
    assert_same_rows(job(spark, str(data_dir), output_dir), run_sql(data_dir, sql))


def test_windows_use_utc_days_and_lateness_cutoff_is_exact(spark, tmp_path):
    scored_at = datetime(2025, 3, 8, 23, 59, 59)
    score_rows = [
        {
            "encounter_id": n,
            "patient_nbr": n,
            "scored_at": scored_at,
            "logged_at": logged_at,
            "score": 0.655,
        }
        for n, logged_at in enumerate(
            [scored_at.replace(day=10), scored_at.replace(day=10, microsecond=1)]
        )
    ]
    append_parquet_file(
        tmp_path, "live_scores", make_arrow_table("live_scores", score_rows)
    )
    append_parquet_file(
        tmp_path, "encounters", make_arrow_table("encounters", [make_stay(9)])
    )
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert collect_sorted_rows(
        jobs.stream_flag_rate(non_utc_session, str(tmp_path))
    ) == [
        (scored_at.date().replace(day=day), "Unknown", 1, 1, 0, 1.0)
        for day in range(2, 9)
    ]


def test_micro_batch_reads_only_affected_day_partitions_and_stream_is_stateless(
    spark, tmp_path
):
    def append_score_and_run(encounter_id: int, day: datetime) -> list[tuple]:
        row = {
            "encounter_id": encounter_id,
            "patient_nbr": 1,
            "scored_at": day,
            "logged_at": day,
            "score": 0.9,
        }
        append_parquet_file(
            tmp_path, "live_scores", make_arrow_table("live_scores", [row])
        )
        return collect_sorted_rows(
            jobs.stream_flag_rate(spark, str(tmp_path), str(tmp_path / "out"))
        )

    append_parquet_file(
        tmp_path,
        "encounters",
        make_arrow_table(
            "encounters", [make_stay(1, race="Asian"), make_stay(2, race="Other")]
        ),
    )
    append_score_and_run(1, datetime(2025, 12, 1))
    (partition_file,) = tmp_path.glob("out/*/stays/day=2025-12-01/*.parquet")
    partition_file.write_bytes(
        b"spoiled on purpose, so that reading this day again would fail"
    )
    assert [row[1:3] for row in append_score_and_run(2, datetime(2025, 1, 1))] == [
        ("Other", 1)
    ] * 7 + [("Asian", 1)] * 7
    assert not list(tmp_path.glob("out/*/progress/state"))
