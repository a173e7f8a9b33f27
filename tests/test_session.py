from stayrisk.plans.inputs import Inputs

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
FIELD_LIMIT = "spark.sql.codegen.maxFields"


def test_default_codegen_limits_apply_only_when_unset(spark, small_dir):
    original_conf = {key: spark.conf.get(key) for key in (METHOD_LIMIT, FIELD_LIMIT)}
    try:
        spark.conf.unset(METHOD_LIMIT)
        spark.conf.set(FIELD_LIMIT, "77")
        Inputs(spark, small_dir)
        assert (spark.conf.get(METHOD_LIMIT), spark.conf.get(FIELD_LIMIT)) == (
            "8000",
            "77",
        )
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
