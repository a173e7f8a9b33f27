"""Data-quality profiles and outcome rates for exploring a table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import LABEL
from stayrisk.functions.numeric import safe_divide
from stayrisk.functions.sql import literal, quote, aggregate_by, string_array
from stayrisk.operators.ordering import top_per_key

# Columns per scan, few enough for Spark to fuse the scan and count into one loop. Wider rows are copied between operators.
_FUSED_COLUMNS = 12


def unpivot_as_text(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``name_col`` and a string ``value_col``, retaining the ``keep`` columns."""
    wide = df.selectExpr(
        *keep, *(f"string({quote(column)}) AS {quote(column)}" for column in columns)
    )
    return wide.unpivot(list(keep), None, name_col, value_col)


def cell_counts(df: DataFrame, columns: Sequence[str], sql_type: str) -> DataFrame:
    """Count the occurrences (``times``) of each ``value`` per ``feature``, cast to ``sql_type`` and including nulls.

    Columns are scanned in small batches, so ``df`` should be stored in a columnar format.
    """

    def count_batch(indices: Sequence[int]) -> DataFrame:
        wide = df.selectExpr(
            *(
                f"CAST({quote(columns[index])} AS {sql_type}) AS `{index}`"
                for index in indices
            )
        )
        return aggregate_by(
            wide.unpivot([], None, "place", "value"),
            ["place", "value"],
            {"times": "count(*)"},
        )

    counts = reduce(
        DataFrame.union, map(count_batch, batched(range(len(columns)), _FUSED_COLUMNS))
    )
    return counts.selectExpr(
        f"{string_array(columns)}[int(place)] AS feature", "value", "times"
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``column_name`` from a single aggregation; ``{0}`` is each aggregate's column placeholder."""

    def build_struct_expr(column: str) -> str:
        fields = (
            f"{template.format(quote(column))} AS {name}"
            for name, template in aggregates.items()
        )
        return f"struct({literal(column)} AS column_name, {', '.join(fields)})"

    entries = aggregate_by(
        df, [], {"entries": f"array({', '.join(map(build_struct_expr, columns))})"}
    )
    return entries.selectExpr("inline(entries)")


def constant_columns(df: DataFrame) -> DataFrame:
    """Flag columns with at most one distinct value, counting null as a value, and report that value as a string."""
    return aggregate_per_column(
        df,
        df.columns,
        {
            "is_constant": "count({0}) = 0 OR (count({0}) = count(*) AND min({0}) = max({0}))",
            "lowest": "string(min({0}))",
        },
    ).selectExpr(
        "column_name", "is_constant", "IF(is_constant, lowest, NULL) AS only_value"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by null count."""
    counts = aggregate_per_column(
        df, df.columns, {"n_missing": "count(*) - count({0})", "n": "count(*)"}
    )
    return counts.where("n_missing > 0").selectExpr(
        "column_name",
        "n_missing",
        "100 * n_missing / n AS pct_missing",
        "row_number() OVER (ORDER BY n_missing DESC, column_name) AS missing_rank",
    )


def missingness_signal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the mean label of null and non-null rows for each column that has both."""
    counts = aggregate_per_column(
        df,
        columns,
        {
            "n": "count(*)",
            "n_recorded": "count({0})",
            "rate_when_recorded": f"avg({LABEL}) FILTER (WHERE {{0}} IS NOT NULL)",
            "rate_when_missing": f"avg({LABEL}) FILTER (WHERE {{0}} IS NULL)",
        },
    )
    return counts.where("n_recorded > 0 AND n_recorded < n").selectExpr(
        "column_name",
        "100 * (n - n_recorded) / n AS pct_missing",
        "rate_when_recorded",
        "rate_when_missing",
        "rate_when_missing - rate_when_recorded AS difference",
    )


def estimated_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (standard error under 1%)."""
    # Hash the values because the HLL sketch ignores empty strings. The self-union removes any dependence on insertion order.
    sketch = "hll_sketch_agg(IF({0} IS NULL, NULL, xxhash64({0})), 14)"
    return aggregate_per_column(
        df, df.columns, {"n_filled": "count({0})", "sketch": sketch}
    ).selectExpr(
        "column_name",
        "n_filled",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_distinct",
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of each non-null value per column. The broadcast side has one row per column."""
    unpivoted = unpivot_as_text(df, columns, "column_name", "value_text").where(
        "value_text IS NOT NULL"
    )
    counts = aggregate_by(unpivoted, ["column_name", "value_text"], {"n": "count(*)"})
    totals = aggregate_by(counts, ["column_name"], {"filled": "sum(n)"})
    return counts.join(F.broadcast(totals), "column_name").selectExpr(
        "column_name", "value_text", "n", "n / filled AS share"
    )


def _records_per_entity(df: DataFrame, record_key: str, entity_key: str) -> DataFrame:
    row_counts = aggregate_by(df, [record_key, entity_key], {"n_rows": "count(*)"})
    return aggregate_by(
        row_counts, [entity_key], {"n_rows": "sum(n_rows)", "n_records": "count(*)"}
    )


def duplicate_summary(df: DataFrame, record_key: str, entity_key: str) -> DataFrame:
    """Return a single row counting duplicate ``record_key`` values and entities with multiple records."""
    return aggregate_by(
        _records_per_entity(df, record_key, entity_key),
        [],
        {
            "n_rows": "coalesce(sum(n_rows), 0)",
            "duplicate_ids": "coalesce(sum(n_rows - n_records), 0)",
            "n_entities": "count(*)",
            "repeat_entities": "count_if(n_records > 1)",
            "max_records": "coalesce(max(n_records), 0)",
        },
    )


def records_per_entity_histogram(
    df: DataFrame, record_key: str, entity_key: str
) -> DataFrame:
    """Count entities by their number of distinct records."""
    return aggregate_by(
        _records_per_entity(df, record_key, entity_key),
        ["n_records"],
        {"n_entities": "count(*)"},
    )


def highest_rates(
    df: DataFrame, attributes: Sequence[str], min_rows: int = 100, top_n: int = 12
) -> DataFrame:
    """Return each attribute's ``top_n`` categories by mean label, among those with at least ``min_rows`` rows."""
    category_counts = aggregate_by(
        unpivot_as_text(df, attributes, "attribute", "group_name", keep=[LABEL]),
        ["attribute", "group_name"],
        {
            "n": "count(*)",
            "n_named": "count(*) * int(group_name IS NOT NULL)",
            "positives": f"sum({LABEL})",
        },
    )
    overall = aggregate_by(
        category_counts, ["attribute"], {"overall_rate": "sum(positives) / sum(n)"}
    )
    rates = category_counts.where(f"n_named >= {max(min_rows, 1)}").selectExpr(
        "attribute", "group_name", "n", "positives / n AS readmit_rate"
    )
    ranked = top_per_key(
        rates, ["attribute"], [F.desc("readmit_rate"), "group_name"], top_n, "rate_rank"
    )
    return ranked.join(F.broadcast(overall), "attribute")


def rates_by_flag(
    df: DataFrame, group_col: str, flag: str, suffixes: tuple[str, str], top_n: int = 6
) -> DataFrame:
    """Return the row count and mean label by ``flag`` for the ``top_n`` largest groups, plus an 'All' total.

    ``group_col`` must have a fixed number of categories. ``suffixes`` name the output columns for flag values 0 and 1.
    """
    count_exprs = {
        f"n_{suffix}": f"count_if({flag} = {value})"
        for value, suffix in enumerate(suffixes)
    }
    count_exprs |= {
        f"pos_{suffix}": f"count_if({flag} = {value} AND {LABEL} = 1)"
        for value, suffix in enumerate(suffixes)
    }
    groups = aggregate_by(df, [group_col], count_exprs)
    largest = groups.orderBy(
        F.expr(f"n_{suffixes[0]} + n_{suffixes[1]}").desc(), group_col
    ).limit(top_n)
    overall = aggregate_by(
        groups,
        [],
        {
            group_col: "'All'",
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        },
    )
    return largest.union(overall).selectExpr(
        group_col,
        *(f"n_{suffix}" for suffix in suffixes),
        *(
            f"{safe_divide(f'pos_{suffix}', f'n_{suffix}')} AS rate_{suffix}"
            for suffix in suffixes
        ),
    )
