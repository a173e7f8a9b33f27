from stayrisk.plans.inputs import Inputs
from tests.test_plan_shapes import get_final_plan


def test_scores_and_encounters_use_sort_merge_join_without_broadcast(spark, small_dir):
    plan = get_final_plan(Inputs(spark, small_dir).cases())
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
