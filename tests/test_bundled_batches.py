from stayrisk.operators.matrices import serialize_batches, deserialize_batches


def test_serialization_round_trips_with_one_row_per_batch(spark):
    points_df = spark.range(0, 1000, 1, 2).selectExpr(
        "double(id) AS weight", "array(id / 7, NULL) AS vector"
    )
    serialized = serialize_batches(points_df).toArrow()
    deserialized = [
        row
        for serialized_batch in serialized.to_batches()
        for batch in deserialize_batches(serialized_batch)
        for row in batch.to_pylist()
    ]
    assert len(serialized) == 2 and deserialized == points_df.toArrow().to_pylist()
