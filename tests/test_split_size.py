import pytest

from stayrisk.plans.inputs import Inputs

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "16m"), ("64m", "64m")])
def test_default_max_partition_bytes_applies_only_when_unset(
    spark, tmp_path, chosen, expected
):
    try:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        if chosen:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
        Inputs(spark, str(tmp_path))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == expected
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
