"""Feature queries: individual feature groups for all input stays, and the full feature table for the cohort."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import FEATURES, LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.operators import features
from stayrisk.operators.cleaning import decode_codes
from stayrisk.plans.inputs import Inputs


def _build_feature_group(
    stays: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return add_features(stays).drop(
        *(name for name in stays.columns if name != ENCOUNTER_ID)
    )


def utilisation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior utilisation and treatment intensity features for each stay."""
    return _build_feature_group(
        Inputs(spark, data_dir).typed_stays(), features.with_utilisation
    )


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and changed medication counts, and A1c and glucose test features, for each stay."""
    return _build_feature_group(
        Inputs(spark, data_dir).typed_stays(), features.with_medication
    )


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stay's three diagnoses to clinical chapters and compute comorbidity features."""
    return _build_feature_group(
        Inputs(spark, data_dir).typed_stays(), features.with_diagnoses
    )


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, admission type, discharge disposition and payer group features for each stay."""
    inputs = Inputs(spark, data_dir)
    return _build_feature_group(
        decode_codes(inputs.typed_stays(), inputs.codes()), features.with_context
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs, label and 68 model features for each cohort patient."""
    return (
        Inputs(spark, data_dir)
        .feature_table()
        .select(ENCOUNTER_ID, PATIENT_ID, LABEL, *FEATURES.names)
    )
