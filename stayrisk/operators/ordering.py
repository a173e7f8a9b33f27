"""Top-k, running totals and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.functions.sql import aggregate_by
from stayrisk.runtime import checkpoint

type Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")


def first_per_key(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_key(df, group_cols, order_by, 1, "_rank").drop("_rank")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_running`` (an inclusive cumulative sum) and ``<weight>_total`` within each group.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned evenly, and each
    partition's window starts with an offset row holding the sums of the preceding partitions. The partitions are
    checkpointed because range boundaries are sampled and both downstream reads must see the same partitioning.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution coalesced the data into one partition, so no offsets are needed.
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partitioned_df.coalesce(1)
            .drop("_block")
            .withColumns(
                {
                    **{f"{w}_total": F.sum(w).over(group_window) for w in weight_cols},
                    **{
                        f"{w}_running": F.sum(w).over(running_window)
                        for w in weight_cols
                    },
                }
            )
        )

    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = aggregate_by(
        partitioned_df, [*group_cols, "_block"], {w: f"sum({w})" for w in weight_cols}
    ).withColumns(
        {
            "_carried": F.lit(True),
            **{f"{w}_total": F.sum(w).over(group_window) for w in weight_cols},
            **{w: F.sum(w).over(preceding_window) for w in weight_cols},
        }
    )
    running_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(F.desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = partitioned_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumns(
        {
            **{f"{w}_running": F.sum(w).over(running_window) for w in weight_cols},
            **{
                f"{w}_total": F.first(f"{w}_total").over(running_window)
                for w in weight_cols
            },
        }
    )
    return totals_df.where("_carried IS NULL").drop("_block", "_carried")


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    numbered_df = running_totals(
        df.withColumn("_one", F.lit(1)), group_cols, order_by, ["_one"]
    ).drop("_one")
    return numbered_df.withColumnsRenamed(
        {"_one_running": "position", "_one_total": "group_size"}
    )
