import math

import pytest
from stayrisk.learning.trees import Forest


def test_shallow_forest_part_count_is_independent_of_row_count():
    assert (
        Forest(depth=8).part_count(10_000_000) == Forest(depth=8).part_count(100) == 8
    )
