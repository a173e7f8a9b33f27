"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame

from stayrisk.functions.sql import with_expressions
from stayrisk.runtime import get_partition_count


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    """Left join ``df`` to a lookup table with one row per ``join_key``, using salting. Reads ``df`` twice.

    The salt is a hash of ``id_col``. Lookup rows are replicated only for the salts that occur, so a key never
    gets more copies than it has rows in ``df``.
    """
    salted_df = with_expressions(
        df,
        {
            "_salt": f"pmod(xxhash64({id_col}), {4 * get_partition_count(df.sparkSession)})"
        },
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
