"""Column names of the hospital encounter schema and their roles as model features."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import astuple, dataclass

ENCOUNTER_ID = "encounter_id"
PATIENT_ID = "patient_nbr"
OUTCOME = "readmitted"
LABEL = "label"
DISPOSITION = "discharge_disposition_id"

CODE_COLUMNS = ("admission_type_id", DISPOSITION, "admission_source_id")
COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSES = ("diag_1", "diag_2", "diag_3")
DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The 50 columns of a raw encounter record, in file order.
ENCOUNTER_COLUMNS = (
    ENCOUNTER_ID,
    PATIENT_ID,
    "race",
    "gender",
    "age",
    "weight",
    *CODE_COLUMNS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    *DIAGNOSES,
    "number_diagnoses",
    "max_glu_serum",
    "a1cresult",
    *DRUGS,
    "med_change",
    "diabetesmed",
    OUTCOME,
)
INTEGER_TYPES = {
    ENCOUNTER_ID: "bigint",
    PATIENT_ID: "bigint",
    **dict.fromkeys(CODE_COLUMNS + COUNT_COLUMNS, "int"),
}

# Using any of these as a feature leaks the patient's identity or the target.
LEAKAGE_COLUMNS = (ENCOUNTER_ID, PATIENT_ID, OUTCOME, LABEL)
# Raw columns that models use only through derived features.
SUPERSEDED_COLUMNS = (
    *CODE_COLUMNS,
    *DIAGNOSES,
    "age",
    "weight",
    "payer_code",
    "max_glu_serum",
    "a1cresult",
)


@dataclass(frozen=True)
class FeatureRoles:
    """An allow-list of model inputs by feature type, so unexpected columns never become features."""

    numeric: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    nominal: tuple[str, ...] = ()

    @property
    def quantitative(self) -> tuple[str, ...]:
        return self.numeric + self.flags + self.ordinal

    @property
    def names(self) -> tuple[str, ...]:
        return self.quantitative + self.nominal

    def only(self, names: Collection[str]) -> FeatureRoles:
        return FeatureRoles(
            *(tuple(name for name in group if name in names) for group in astuple(self))
        )

    def unclaimed(self, columns: Iterable[str]) -> list[str]:
        """Return the columns that are neither features nor explicitly excluded."""
        known_columns = {*self.names, *LEAKAGE_COLUMNS, *SUPERSEDED_COLUMNS}
        return [name for name in columns if name not in known_columns]


FEATURES = FeatureRoles(
    numeric=(
        *COUNT_COLUMNS,
        "total_prior_visits",
        "prior_emergency_ratio",
        "service_intensity",
        "meds_per_day",
        "labs_per_day",
        "procedures_per_day",
        "num_meds_prescribed",
        "num_med_changes",
        "n_distinct_diag_groups",
        "comorbidity_burden",
        "age_midpoint",
    ),
    flags=(
        "prior_inpatient_flag",
        "high_utilizer",
        "long_stay",
        "a1c_tested",
        "glucose_tested",
        "diabetes_is_primary",
        "has_circulatory",
        "emergency_admission",
        "discharged_home",
        "weight_recorded",
        "payer_unknown",
        "specialty_unknown",
    ),
    ordinal=("a1c_severity_ord", "glucose_severity_ord"),
    nominal=(
        "race",
        "gender",
        "medical_specialty",
        *DRUGS,
        "med_change",
        "diabetesmed",
        *(f"{code}_desc" for code in CODE_COLUMNS),
        *(f"{diagnosis}_group" for diagnosis in DIAGNOSES),
        "payer_group",
    ),
)


def validate_no_leakage(input_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if the model inputs include an identifier, the label or the raw outcome column."""
    leaked_columns = sorted(set(input_columns) & set(LEAKAGE_COLUMNS))
    if leaked_columns:
        raise ValueError(f"a model must not read {', '.join(leaked_columns)}")
