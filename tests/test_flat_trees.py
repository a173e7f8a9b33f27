import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from stayrisk.learning.training_set import TrainingSet
from stayrisk.learning.trees import Forest, TreeModel
from stayrisk.sources.folders import Folder


def make_training_set(spark, num_rows: int) -> TrainingSet:
    features = ", ".join(
        f"double(pmod(xxhash64({column}, id), 9))" for column in range(4)
    )
    columns = (
        "id AS encounter_id",
        "int(id % 4 = 0) AS label",
        f"array({features}) AS features",
    )
    return TrainingSet.of(spark.range(0, num_rows, 1, 2).selectExpr(*columns))


def test_forest_scores_match_mllib_without_serializing_mllib_models_to_tasks(
    spark, frame, tmp_path
):
    model = Forest(trees=3, leaf_rows=2).fit(make_training_set(spark, 400))
    folder = Folder(spark, str(tmp_path))
    # Half-integer values fall exactly on the split thresholds.
    points = [
        *(np.random.default_rng(0).integers(-1, 19, (20, 4)) / 2).tolist(),
        [float("nan")] * 4,
    ]
    df, (mllib_model,) = (
        frame("features array<double>", [(point,) for point in points]),
        model.parts,
    )
    scored_df = model.predict(df, "p")
    scores = [row.p for row in scored_df.collect()]
    assert scores == pytest.approx(
        [mllib_model.predictProbability(Vectors.dense(point))[1] for point in points],
        abs=1e-12,
    )
    assert "UDF(" not in scored_df._jdf.queryExecution().analyzed().toString()

    model.save(folder)
    assert [
        row.p for row in TreeModel.load(folder, "forest").predict(df, "p").collect()
    ] == scores
    with pytest.raises(FileExistsError):
        model.save(folder)
