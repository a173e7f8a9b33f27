"""Patient splitting, sampling and class weighting for training, plus split validation."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import (
    FEATURES,
    LABEL,
    PATIENT_ID,
    ENCOUNTER_ID,
    validate_no_leakage,
)
from stayrisk.functions.sql import with_expressions
from stayrisk.learning.training_set import ClassCounts
from stayrisk.operators import splitting
from stayrisk.operators.checks import require_partition, split_checks
from stayrisk.operators.cleaning import all_eligible_stays
from stayrisk.operators.features import with_features
from stayrisk.operators.ranking import case_studies
from stayrisk.plans.inputs import Inputs
from stayrisk.policy import SERVING_MODEL, SERVING_THRESHOLD
from stayrisk.runtime import checkpoint


def _load_training_labels(inputs: Inputs) -> DataFrame:
    return checkpoint(
        inputs.with_split(inputs.first_stays())
        .where("NOT is_held_out")
        .select(ENCOUNTER_ID, LABEL)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort 60/20/20 into train, validation and test sets, stratified by readmission label."""
    cohort = checkpoint(
        Inputs(spark, data_dir).first_stays().select(ENCOUNTER_ID, PATIENT_ID, LABEL)
    )
    assignments = splitting.stratified_split(cohort)
    require_partition(assignments)
    return assignments


def patient_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all eligible encounters into train and test sets so that no patient appears in both."""
    encounters = all_eligible_stays(Inputs(spark, data_dir).table("encounters"))
    return splitting.group_split(
        checkpoint(encounters.select(ENCOUNTER_ID, PATIENT_ID, LABEL))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training patients to five cross-validation folds of equal size and class balance."""
    return splitting.stratified_folds(_load_training_labels(Inputs(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and readmission rate of the train, validation and test splits."""
    inputs = Inputs(spark, data_dir)
    return splitting.split_summary(inputs.with_split(inputs.first_stays()))


def leakage_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the splits used for the recorded scores for patient overlap, coverage, test size and class balance."""
    validate_no_leakage(FEATURES.names)
    inputs = Inputs(spark, data_dir)
    patient_lookup = (
        inputs.table("encounters")
        .select(ENCOUNTER_ID, PATIENT_ID)
        .dropDuplicates([ENCOUNTER_ID])
    )
    scored = (
        inputs.table("model_scores")
        .where("split IN ('val', 'test')")
        .select(ENCOUNTER_ID, "split")
        .distinct()
    )
    cohort = inputs.with_split(inputs.first_stays()).selectExpr(
        PATIENT_ID, LABEL, "IF(is_held_out, NULL, 'train') AS split"
    )
    return split_checks(
        cohort.unionByName(
            scored.join(patient_lookup, ENCOUNTER_ID).drop(ENCOUNTER_ID),
            allowMissingColumns=True,
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training patient's sample weights to offset class imbalance in linear and boosted models."""
    train_df = _load_training_labels(Inputs(spark, data_dir))
    counts = ClassCounts.of(train_df)
    return with_expressions(
        train_df,
        {
            "balanced_weight": counts.balanced_weight,
            "boost_weight": counts.boost_weight,
        },
    )


def sample_with_pins(spark: SparkSession, data_dir: str, size: int = 4000) -> DataFrame:
    """Draw a random sample of patients for review, always including the case studies first."""
    inputs = Inputs(spark, data_dir)
    case_study_rows = case_studies(
        inputs.cases("test", (SERVING_MODEL,)), SERVING_THRESHOLD
    ).collect()
    cohort = checkpoint(inputs.first_stays().select(ENCOUNTER_ID))
    return splitting.sample_with_pins(
        cohort, [row[ENCOUNTER_ID] for row in case_study_rows], size
    )


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation set's numeric features with 10, 20 and 30 percent of values randomly set to null."""
    inputs = Inputs(spark, data_dir)
    val_df = with_features(
        inputs.with_split(inputs.first_stays()).where("split = 'val'")
    )
    return splitting.mask_at_random(val_df, FEATURES.numeric, [10, 20, 30]).select(
        ENCOUNTER_ID, "missing_pct", *FEATURES.numeric
    )
