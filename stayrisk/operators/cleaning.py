"""Build a cohort from raw stays: type casting, exclusions, deduplication, code lookups and missing values."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    DISPOSITION,
    DRUGS,
    INTEGER_TYPES,
    LABEL,
    OUTCOME,
    PATIENT_ID,
    ENCOUNTER_ID,
)
from stayrisk.functions.clinical import readmission_label
from stayrisk.functions.numeric import flag, safe_divide
from stayrisk.functions.parsing import (
    MISSING_MARKER,
    UNKNOWN,
    parse_integer,
    fill_unknown,
    null_if_missing,
)
from stayrisk.functions.sql import (
    case_when,
    with_expressions,
    literal,
    lookup,
    is_in,
    quote,
    aggregate_by,
)
from stayrisk.operators.ordering import first_per_key

# Discharge codes that mean death or hospice care.
END_OF_LIFE_CODES = (11, 13, 14, 19, 20, 21)
INVALID_GENDER = "Unknown/Invalid"
# Lookup table descriptions that are treated as missing.
PLACEHOLDER_LABELS = ("NULL", "Not Available", "Not Mapped", "Unknown/Invalid")

# Lookup tables up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_CODES = 500
MAX_BROADCAST_CODES = 1_000_000

_SEPARATOR = literal("\x1f")


@dataclass(frozen=True)
class Exclusion:
    """A rule that drops stays where ``condition`` is true after casting ``column``. A null result keeps the stay."""

    name: str
    column: str
    condition: str


EXCLUSIONS = (
    Exclusion(
        "drop_expired_hospice", DISPOSITION, is_in(DISPOSITION, END_OF_LIFE_CODES)
    ),
    Exclusion(
        "drop_invalid_gender",
        "gender",
        f"gender IS NULL OR gender = {literal(INVALID_GENDER)}",
    ),
)

AUDIT_REASONS = {
    "raw": "Stays as delivered, copies included.",
    "drop_expired_hospice": "Patients who died or entered hospice care are not candidates for follow-up.",
    "drop_invalid_gender": "Stays without a usable gender cannot be audited for fairness.",
    "deduplicate_patients": "Only the first stay of a patient is kept, so that nobody can be in two splits.",
}


def type_columns(
    raw: DataFrame,
    columns: Collection[str] | None = None,
    integer_types: Mapping[str, str] = INTEGER_TYPES,
) -> DataFrame:
    """Replace the missing-value marker with null and cast numeric strings to integers. Idempotent."""
    return with_expressions(
        raw,
        {
            name: (
                parse_integer(name, integer_types[name])
                if name in integer_types
                else null_if_missing(name)
            )
            for name, dtype in raw.dtypes
            if dtype == "string" and (columns is None or name in columns)
        },
    )


def add_label(stays: DataFrame) -> DataFrame:
    return with_expressions(stays, {LABEL: readmission_label(OUTCOME)})


def drop_excluded(
    stays: DataFrame, exclusions: Sequence[Exclusion] = EXCLUSIONS
) -> DataFrame:
    """Filter out stays that match an exclusion rule, casting only the columns the rules read."""
    typed_df = type_columns(stays, [rule.column for rule in exclusions])
    return typed_df.where(
        case_when([(rule.condition, "false") for rule in exclusions], "true")
    )


def _deduplicate_and_cast(
    stays: DataFrame,
    key: str,
    order_by: str,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Drop excluded stays, keep the first row per ``key`` and cast the columns.

    A two-character string takes 16 bytes in a sort or shuffle, so string columns are packed into a few delimited
    columns, which Spark prunes when unused. Values that would not round-trip through a split are also stored as an
    array. Packing uses the raw values to avoid intermediate copies of the wide rows.
    """
    string_cols = [
        name
        for name, dtype in stays.dtypes
        if dtype == "string" and name not in (key, order_by, OUTCOME, DISPOSITION)
    ]
    column_groups = (
        DRUGS,
        CODE_COLUMNS + COUNT_COLUMNS,
        set(string_cols) - {*DRUGS, *CODE_COLUMNS, *COUNT_COLUMNS},
    )
    pack_exprs = {}
    unpack_exprs = {}
    restore_exprs = {}
    for index, names in enumerate(
        filter(
            None,
            (
                [name for name in string_cols if name in group]
                for group in column_groups
            ),
        )
    ):
        values_sql = ", ".join(
            f"coalesce({quote(name)}, {literal(MISSING_MARKER)})" for name in names
        )
        concat_expr = f"concat_ws({_SEPARATOR}, {values_sql})"
        is_splittable = f"is_valid_utf8({concat_expr}) AND NOT contains(concat({values_sql}), {_SEPARATOR})"
        pack_exprs |= {
            f"_joined_{index}": concat_expr,
            f"_listed_{index}": f"IF({is_splittable}, NULL, array({values_sql}))",
        }
        unpack_exprs[f"_cells_{index}"] = (
            f"coalesce(_listed_{index}, split(_joined_{index}, {_SEPARATOR}))"
        )
        restore_exprs |= {
            name: f"_cells_{index}[{position}]" for position, name in enumerate(names)
        }
    deduped_df = first_per_key(
        drop_excluded(with_expressions(stays, pack_exprs)).drop(*string_cols),
        [key],
        [order_by],
    )
    annotated_df = annotate(deduped_df) if annotate else deduped_df
    columns = [
        *stays.columns,
        *(name for name in annotated_df.columns if name not in deduped_df.columns),
    ]
    return type_columns(
        with_expressions(
            with_expressions(annotated_df, unpack_exprs), restore_exprs
        ).select(*map(quote, columns)),
        stays.columns,
    )


def first_eligible_stays(
    raw: DataFrame, annotate: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return each patient's earliest eligible stay, with columns cast and the label added.

    ``annotate`` adds columns keyed on the IDs while the rows are still packed, so a join copies far less data.
    """
    return add_label(_deduplicate_and_cast(raw, PATIENT_ID, ENCOUNTER_ID, annotate))


def all_eligible_stays(raw: DataFrame) -> DataFrame:
    """Return all eligible stays, deduplicated by encounter ID, with columns cast and the label added."""
    return add_label(_deduplicate_and_cast(raw, ENCOUNTER_ID, PATIENT_ID))


def decode_codes(
    stays: DataFrame,
    codes: DataFrame,
    columns: Sequence[str] = CODE_COLUMNS,
    max_inline: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Add ``<column>_desc`` from a (column_name, code, description) table; 'Unknown' if missing or a placeholder."""
    labels_df = codes.where(
        f"{is_in('column_name', columns)} AND NOT {is_in('description', PLACEHOLDER_LABELS)}"
    )
    rows = labels_df.take(max_inline + 1)
    if len(rows) <= max_inline:
        mappings = {
            name: {row.code: row.description for row in rows if row.column_name == name}
            for name in columns
        }
        return with_expressions(
            stays,
            {
                f"{name}_desc": lookup(name, mapping, UNKNOWN)
                for name, mapping in mappings.items()
            },
        )
    # The join key is skewed (a few codes cover most stays), so a shuffle join is the last resort.
    can_broadcast = labels_df.count() <= MAX_BROADCAST_CODES
    for name in columns:
        lookup_df = labels_df.where(F.col("column_name") == name).selectExpr(
            "code AS _code", "description AS _label"
        )
        joined_df = stays.join(
            F.broadcast(lookup_df) if can_broadcast else lookup_df,
            F.col(name) == F.col("_code"),
            "left",
        )
        stays = with_expressions(
            joined_df, {f"{name}_desc": fill_unknown("_label")}
        ).drop("_code", "_label")
    return stays


def mark_missing_values(stays: DataFrame) -> DataFrame:
    """Encode missingness with 'Unknown' categories and indicators, replacing the rarely recorded weight with a flag."""
    filled_df = with_expressions(
        stays,
        {
            name: fill_unknown(name)
            for name in ("race", "payer_code", "medical_specialty")
        },
    )
    return with_expressions(
        filled_df,
        {
            "weight_recorded": flag("weight IS NOT NULL"),
            "payer_unknown": flag(f"payer_code = {literal(UNKNOWN)}"),
            "specialty_unknown": flag(f"medical_specialty = {literal(UNKNOWN)}"),
        },
    ).drop("weight")


def align_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing columns with null and dropping extra ones."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_cols else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def audit_cleaning(
    typed_df: DataFrame, exclusions: Sequence[Exclusion] = EXCLUSIONS
) -> DataFrame:
    """Count rows before and after each cleaning step in one pass, attributing drops to the first failed rule."""
    rules_passed = case_when(
        [(rule.condition, str(index)) for index, rule in enumerate(exclusions)],
        str(len(exclusions)),
    )
    remaining_counts = [
        f"count_if(passed >= {index})" for index in range(len(exclusions) + 1)
    ]
    patient_counts_df = aggregate_by(
        typed_df.selectExpr(PATIENT_ID, f"{rules_passed} AS passed"),
        [PATIENT_ID],
        {
            f"left_{index}": count
            for index, count in enumerate(
                [*remaining_counts, f"least(1, {remaining_counts[-1]})"]
            )
        },
    )
    totals_df = aggregate_by(
        patient_counts_df,
        [],
        {name: f"coalesce(sum({name}), 0)" for name in patient_counts_df.columns[1:]},
    )
    steps = ["raw", *(rule.name for rule in exclusions), "deduplicate_patients"]
    step_structs = ", ".join(
        f"struct({index + 1} AS step_no, {literal(name)} AS step_name, "
        f"left_{max(index - 1, 0)} AS rows_before, left_{index} AS rows_after)"
        for index, name in enumerate(steps)
    )
    return totals_df.selectExpr(f"inline(array({step_structs}))").selectExpr(
        "step_no",
        "step_name",
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS rows_dropped",
        f"bround({safe_divide('100 * (rows_before - rows_after)', 'rows_before', 0.0)}, 2) AS pct_dropped",
        f"{lookup('step_name', AUDIT_REASONS)} AS reason",
    )


def exclusion_counts(
    typed_df: DataFrame, codes: DataFrame, column: str, excluded_codes: Sequence[int]
) -> DataFrame:
    """Return the description and row count for each excluded code in ``column``."""
    code_structs = ", ".join(
        f"named_struct('code', {code}, 'n_rows', count_if({column} = {code}))"
        for code in excluded_codes
    )
    counts_df = aggregate_by(
        typed_df,
        [],
        {
            "per_code": f"array({code_structs})",
            "total_excluded": f"count_if({is_in(column, excluded_codes)})",
            "n": "count(*)",
        },
    ).selectExpr(
        "inline(per_code)",
        "total_excluded",
        f"{safe_divide('100 * total_excluded', 'n')} AS pct_excluded",
    )
    return counts_df.join(
        codes.where(F.col("column_name") == column), "code", "left"
    ).selectExpr(
        "code",
        "coalesce(description, '?') AS meaning",
        "n_rows",
        "total_excluded",
        "pct_excluded",
    )
