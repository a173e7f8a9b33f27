"""Test that results are unchanged when tasks fail after producing their output and are retried."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from stayrisk.llm import queries
from stayrisk.llm.training_shards import verify_shards
from tests.llm.support import to_sorted_tuples


@pytest.fixture
def fail_first_attempts(spark, monkeypatch):
    """Yield a function that makes each mapInArrow task fail its first attempt and returns a retry accumulator."""
    dataframe_class = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, function, schema):
        def run_attempt(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure that is made up for the test")
            retry_count.add(1)

        return original_map_in_arrow(df, run_attempt, schema)

    def inject_failures():
        spark.sparkContext.setLogLevel("OFF")
        monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
        return retry_count

    yield inject_failures
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.language_model_scores, corpus_pipeline.run]
)
def test_retried_tasks_return_identical_rows(
    spark, small_dir, fail_first_attempts, query
):
    expected = to_sorted_tuples(query(spark, small_dir).collect())
    retry_count = fail_first_attempts()
    assert (
        to_sorted_tuples(query(spark, small_dir).collect()) == expected
        and retry_count.value > 0
    )


def test_retried_tasks_write_identical_shards(
    spark, small_dir, fail_first_attempts, tmp_path
):
    def write_shards(dir_name: str) -> tuple[list, dict]:
        index = queries.training_order(
            spark, small_dir, str(tmp_path / dir_name)
        ).collect()
        return sorted(index), {
            path.name: path.read_bytes()
            for path in (tmp_path / dir_name).iterdir()
            if path.is_file()
        }

    expected = write_shards("calm")
    retry_count = fail_first_attempts()
    assert write_shards("troubled") == expected and retry_count.value > 0
    assert [
        row.passed for row in verify_shards(spark, str(tmp_path / "troubled")).collect()
    ] == [True]
