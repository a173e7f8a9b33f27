"""A keyed pseudorandom permutation as a column expression, for permuting indices without a sort or lookup table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 6


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``0 <= index < size`` bijectively onto the same range, using the permutation selected by ``key``.

    A Feistel network permutes the smallest near-square grid with at least ``size`` cells (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). Out-of-range values are re-encrypted until they are in range
    (cycle walking). The number of out-of-range cells bounds the number of iterations.
    """
    num_rows = F.ceil(F.sqrt(size))
    num_columns = _integer_divide(size + num_rows - 1, num_rows)

    def apply_round(value: Column, round_index: Column) -> Column:
        left = _integer_divide(value, num_columns)
        right = value % num_columns
        return (
            right * num_rows
            + (left + F.pmod(F.xxhash64(key, round_index, right), num_rows)) % num_rows
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(_FEISTEL_ROUNDS))), value, apply_round)

    def cycle_walk(value: Column) -> Column:
        out_of_range_cells = F.sequence(size.cast("long"), num_rows * num_columns - 1)
        in_range_value = F.aggregate(
            out_of_range_cells,
            value,
            lambda acc, _: F.when(acc < size, acc).otherwise(encrypt(acc)),
        )
        return F.when(value < size, value).otherwise(in_range_value)

    return F.aggregate(
        F.lit(list(range(_FEISTEL_ROUNDS))), index.cast("long"), apply_round, cycle_walk
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
