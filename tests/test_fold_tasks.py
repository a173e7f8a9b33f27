from stayrisk.columns import FeatureRoles
from stayrisk.learning.cross_validation import StratifiedFolds


def test_concurrently_fitted_folds_are_not_split_into_small_partitions(spark):
    df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id AS encounter_id", "int(id % 2) AS label", "id % 9 AS x"
    )
    for train, _ in StratifiedFolds(df, FeatureRoles(numeric=("x",)), folds=2)._folds:
        vectors_df = train.vectors(train.counts)
        assert (vectors_df.count(), vectors_df.rdd.getNumPartitions()) == (20_000, 1)
