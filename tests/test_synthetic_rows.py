import numpy as np

from stayrisk.learning.training_set import Block, ClassCounts, TrainingSet


def test_interpolated_rows_are_stored_compactly_without_loss_or_duplication(frame):
    rng = np.random.default_rng(0)
    schema = "encounter_id bigint, label int, features array<double>"
    # Mimic interpolation between two encoded rows: every column mixes zeros and ones with some fractional values.
    points = np.where(
        rng.random((300, 21)) < 0.1,
        rng.random((300, 21)),
        rng.integers(0, 2, (300, 21)),
    )
    rows = [
        (encounter_id, int(encounter_id >= 90), point)
        for encounter_id, point in enumerate(points.tolist())
    ]
    original = TrainingSet.of(frame(schema, rows[:100]).coalesce(1))
    extended = original.extended(frame(schema, rows[100:]).coalesce(1))
    packed_blocks = extended.blocks().collect()
    assert extended.counts == ClassCounts(90, 210)
    np.testing.assert_array_equal(
        np.vstack([Block.unpack(block).features for block in packed_blocks]), points
    )
    assert (
        sum(len(block.marks) + len(block.numbers) for block in packed_blocks)
        < points.nbytes / 5
    )
    assert original.extended(frame(schema, [])).counts == original.counts
