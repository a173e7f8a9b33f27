import re

from stayrisk import session
from stayrisk.plans.inputs import Inputs
from tests.support import append_parquet_file, make_stay, make_arrow_table

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, tmp_path, monkeypatch
):
    def get_shuffle_partition_count() -> int:
        plan = (
            Inputs(spark, str(tmp_path))
            .first_stays()
            .select("label")
            ._jdf.queryExecution()
            .executedPlan()
        )
        return int(
            re.search(r"hashpartitioning\(patient_nbr#\w+, (\d+)\)", plan.toString())[1]
        )

    stays = make_arrow_table("encounters", [make_stay(1), make_stay(2)])
    append_parquet_file(tmp_path, "encounters", stays)
    (parquet_file,) = (tmp_path / "encounters.parquet").iterdir()
    monkeypatch.setattr(
        session, "STORED_BYTES_PER_PARTITION", parquet_file.stat().st_size // 6 + 1
    )
    try:
        assert get_shuffle_partition_count() == 8
        append_parquet_file(tmp_path, "encounters", stays)
        assert get_shuffle_partition_count() == 12
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
