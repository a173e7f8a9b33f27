"""Feature engineering for hospital stays.

Every feature depends only on its own row and never on the outcome. Features can therefore be derived before
splitting without data leakage, and training, batch scoring and streaming share the same code.
"""

from pyspark.sql import DataFrame

from stayrisk.columns import DIAGNOSES, DRUGS
from stayrisk.functions import clinical
from stayrisk.functions.numeric import count_true, flag, safe_divide, bigint_sum
from stayrisk.functions.parsing import strip, parse_unsigned_decimal
from stayrisk.functions.sql import with_expressions, literal, lookup, is_in

_PRIOR_VISITS = bigint_sum(
    ["number_outpatient", "number_emergency", "number_inpatient"]
)

UTILISATION = {
    "total_prior_visits": _PRIOR_VISITS,
    "service_intensity": bigint_sum(
        ["num_lab_procedures", "num_procedures", "num_medications"]
    ),
    "prior_inpatient_flag": flag("number_inpatient > 0"),
    "high_utilizer": flag("number_inpatient >= 2"),
    "long_stay": flag("time_in_hospital > 7"),
    "prior_emergency_ratio": safe_divide("number_emergency", _PRIOR_VISITS, 0.0),
    "meds_per_day": clinical.per_day("num_medications", "time_in_hospital"),
    "labs_per_day": clinical.per_day("num_lab_procedures", "time_in_hospital"),
    "procedures_per_day": clinical.per_day("num_procedures", "time_in_hospital"),
}

_VISIT_FEATURES = ("total_prior_visits", "prior_emergency_ratio")
# Maps each field that a what-if scenario can override to the features that depend on it.
DEPENDENT_FEATURES = {
    "age": ("age_midpoint",),
    "a1cresult": ("a1c_tested", "a1c_severity_ord"),
    "discharge_disposition_id": ("discharge_disposition_id_desc", "discharged_home"),
    "time_in_hospital": (
        "time_in_hospital",
        "long_stay",
        "meds_per_day",
        "labs_per_day",
        "procedures_per_day",
    ),
    "number_diagnoses": ("number_diagnoses", "comorbidity_burden"),
    "num_medications": ("num_medications", "service_intensity", "meds_per_day"),
    "number_inpatient": (
        "number_inpatient",
        "prior_inpatient_flag",
        "high_utilizer",
        *_VISIT_FEATURES,
    ),
    "number_emergency": ("number_emergency", *_VISIT_FEATURES),
    "number_outpatient": ("number_outpatient", *_VISIT_FEATURES),
}


def with_utilisation(stays: DataFrame) -> DataFrame:
    """Add features for prior-year healthcare utilisation and the intensity of the current stay."""
    return with_expressions(stays, UTILISATION)


def with_medication(stays: DataFrame) -> DataFrame:
    """Add prescription and dose-change counts from the available drug columns, plus A1C and glucose test features."""
    drug_cols = [name for name in stays.columns if name in DRUGS]
    return with_expressions(
        stays,
        {
            "num_meds_prescribed": count_true(f"{drug} != 'No'" for drug in drug_cols),
            "num_med_changes": count_true(
                is_in(drug, ("Up", "Down")) for drug in drug_cols
            ),
            "a1c_tested": clinical.was_tested("a1cresult"),
            "a1c_severity_ord": lookup("a1cresult", clinical.A1C_SEVERITY, 0),
            "glucose_tested": clinical.was_tested("max_glu_serum"),
            "glucose_severity_ord": lookup(
                "max_glu_serum", clinical.GLUCOSE_SEVERITY, 0
            ),
        },
    )


def with_diagnoses(stays: DataFrame, integer_part: bool = False) -> DataFrame:
    """Add the clinical chapter of each diagnosis and the comorbidity features derived from the chapters.

    Uses only two projections because each copies the whole wide row. Spark eliminates common subexpressions in each.
    """
    text_exprs = {f"_{name}_text": strip(name) for name in DIAGNOSES}
    numeric_exprs = {
        f"_{name}_number": parse_unsigned_decimal(strip(name)) for name in DIAGNOSES
    }
    chapters = {
        f"{name}_group": clinical.diagnosis_chapter(
            f"_{name}_text", f"_{name}_number", integer_part
        )
        for name in DIAGNOSES
    }
    seen = [literal(clinical.NO_DIAGNOSIS), *chapters.values()]
    return with_expressions(
        with_expressions(stays, text_exprs | numeric_exprs),
        {
            **chapters,
            "n_distinct_diag_groups": count_true(
                f"{chapter} NOT IN ({', '.join(seen[:index])})"
                for index, chapter in enumerate(chapters.values(), 1)
            ),
            "diabetes_is_primary": flag(f"{chapters['diag_1_group']} = 'Diabetes'"),
            "has_circulatory": flag(
                f"'Circulatory' IN ({', '.join(chapters.values())})"
            ),
            "comorbidity_burden": "number_diagnoses",
        },
    ).drop(*text_exprs, *numeric_exprs)


def with_context(stays: DataFrame) -> DataFrame:
    """Add age, admission, discharge and payer features. Flags are 0 if their code column was not decoded."""

    def description_flag(code_col: str, description: str) -> str:
        return (
            flag(f"{code_col}_desc = {literal(description)}")
            if f"{code_col}_desc" in stays.columns
            else "0"
        )

    return with_expressions(
        stays,
        {
            "age_midpoint": clinical.age_midpoint("age"),
            "emergency_admission": description_flag("admission_type_id", "Emergency"),
            "discharged_home": description_flag(
                "discharge_disposition_id", "Discharged to home"
            ),
            "payer_group": clinical.payer_group("payer_code"),
        },
    )


def with_features(stays: DataFrame) -> DataFrame:
    """Add all derived features. Spark prunes those that a query does not use."""
    return with_context(with_diagnoses(with_medication(with_utilisation(stays))))
