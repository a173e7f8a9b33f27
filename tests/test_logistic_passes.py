from unittest.mock import Mock

from stayrisk.learning import logistic
from stayrisk.learning.training_set import TrainingSet


def test_unrepresentative_first_partition_adds_no_training_passes(spark, monkeypatch):
    # The feature predicts the label perfectly in the first of four partitions, but is uninformative in the others.
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS encounter_id",
        "int(id % 2) AS label",
        "array(double(IF(id < 1000, id % 2, id div 2 % 2))) AS features",
    )
    sum_spy = Mock(wraps=logistic.sum_over_batches)
    monkeypatch.setattr(logistic, "sum_over_batches", sum_spy)
    logistic.Logistic().fit(TrainingSet.of(df))
    assert sum_spy.call_count <= 4
