from stayrisk.learning import trees
from stayrisk.learning.training_set import SHARED_TASK_ROWS
from tests.test_flat_trees import make_training_set


def test_forest_trains_on_all_rows_in_few_large_partitions(spark):
    train = make_training_set(spark, SHARED_TASK_ROWS + 1)
    trees.Forest(trees=2, depth=1, columns="all").fit(train)
    (vectors_df,) = train._vectors.values()
    assert vectors_df.count() == train.counts.total
    assert vectors_df.rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )
