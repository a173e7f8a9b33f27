"""Exploratory data analysis: data quality, distributions, outcome rates, associations and patient clusters."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.columns import (
    COUNT_COLUMNS,
    DISPOSITION,
    FEATURES,
    LABEL,
    OUTCOME,
    PATIENT_ID,
    ENCOUNTER_ID,
)
from stayrisk.functions.sql import with_expressions, aggregate_by
from stayrisk.learning.clustering import Clustering
from stayrisk.learning.projection import with_principal_components
from stayrisk.operators import association, profiling, quantiles
from stayrisk.operators.cleaning import add_label
from stayrisk.operators.features import with_features, with_utilisation
from stayrisk.plans.inputs import Inputs
from stayrisk.runtime import checkpoint, create_small_dataframe
from stayrisk.sources.versions import publish

HEAVY_TAILED = (
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "num_lab_procedures",
    "num_medications",
)
OFTEN_MISSING = ("weight", "medical_specialty", "payer_code", "race")
RISK_CATEGORIES = (
    "age",
    "race",
    "payer_group",
    "discharge_disposition_id_desc",
    "diag_1_group",
)
PATIENT_PROFILE = (
    "age_midpoint",
    "num_med_changes",
    *(name for name in COUNT_COLUMNS if name != "num_procedures"),
)


def _load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort with the features that do not require a code lookup."""
    return with_features(Inputs(spark, data_dir).first_stays())


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of missing values per raw column."""
    return profiling.missing_counts(Inputs(spark, data_dir).typed_stays())


def missing_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates between rows with missing and recorded values."""
    return profiling.missingness_signal(
        add_label(Inputs(spark, data_dir).typed_stays()), OFTEN_MISSING
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for the raw outcome, gender and discharge disposition columns."""
    return profiling.value_shares(
        Inputs(spark, data_dir).typed_stays(), [OUTCOME, "gender", DISPOSITION]
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate IDs and repeat patients in the raw encounters.

    Rows with the same encounter ID are exact duplicates, so only the two ID columns are needed rather than all 50.
    """
    return profiling.duplicate_summary(
        Inputs(spark, data_dir).table("encounters"), ENCOUNTER_ID, PATIENT_ID
    ).selectExpr(
        "n_rows",
        "duplicate_ids AS duplicate_rows",
        "duplicate_ids",
        "n_entities AS n_patients",
        "repeat_entities AS repeat_patients",
        "max_records AS max_encounters",
    )


def encounters_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of distinct encounters per patient."""
    histogram = profiling.records_per_entity_histogram(
        Inputs(spark, data_dir).table("encounters"), ENCOUNTER_ID, PATIENT_ID
    )
    return histogram.toDF("n_encounters", "n_patients")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate before and after cleaning and deduplicating to one encounter per patient."""
    inputs = Inputs(spark, data_dir)

    def summarise_labels(population: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{population}' AS population",
            "count(*) AS n",
            f"count_if({LABEL} = 1) AS positives",
            f"avg({LABEL}) AS positive_rate",
        )

    return summarise_labels("raw", add_label(inputs.typed_stays())).union(
        summarise_labels("cohort", inputs.first_stays())
    )


def describe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact tail percentiles for the cohort's heavy-tailed count columns."""
    stats = quantiles.describe(Inputs(spark, data_dir).first_stays(), HEAVY_TAILED)
    return (
        create_small_dataframe(spark, zip(HEAVY_TAILED), "feature string")
        .join(stats, "feature", "left")
        .fillna({"n": 0})
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the cohort's heavy-tailed count columns."""
    return quantiles.boxplots(Inputs(spark, data_dir).first_stays(), HEAVY_TAILED)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, tail quantiles and clipping bounds of counts and per-day rates over all raw encounters."""
    return quantiles.approx_quantiles(
        with_utilisation(Inputs(spark, data_dir).typed_stays()),
        [*COUNT_COLUMNS, "meds_per_day", "labs_per_day", "procedures_per_day"],
        permilles=[5, 250, 500, 750, 950, 990, 995],
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return profiling.estimated_cardinalities(Inputs(spark, data_dir).typed_stays())


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups with the highest readmission rates by age, race, payer, disposition and primary diagnosis."""
    return profiling.highest_rates(
        Inputs(spark, data_dir).feature_table(), RISK_CATEGORIES
    )


def prior_inpatient_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by number of prior inpatient visits, bucketing five or more as 5."""
    patients = (
        Inputs(spark, data_dir).first_stays().where("number_inpatient IS NOT NULL")
    )
    bucketed = with_expressions(patients, {"visits": "least(number_inpatient, 5)"})
    return aggregate_by(
        bucketed, ["visits"], {"n": "count(*)", "readmit_rate": f"avg({LABEL})"}
    )


def a1c_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates with and without an HbA1c test, overall and for the most common diagnosis groups."""
    patients = _load_patients(spark, data_dir)
    return profiling.rates_by_flag(
        patients, "diag_1_group", "a1c_tested", ("not_measured", "measured")
    )


def diagnosis_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count, readmission rate and distinct code count per primary diagnosis group."""
    return aggregate_by(
        _load_patients(spark, data_dir),
        ["diag_1_group"],
        {
            "patients": "count(*)",
            "readmit_rate": f"avg({LABEL})",
            "distinct_codes": "count(DISTINCT diag_1)",
        },
    )


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations to identify redundant numeric features."""
    feature_names = sorted(FEATURES.numeric)
    correlations = association.rank_correlations(
        _load_patients(spark, data_dir), feature_names
    )
    pairs = create_small_dataframe(
        spark, combinations(feature_names, 2), "a string, b string"
    ).join(correlations, ["a", "b"], "left")
    return pairs.fillna({"n": 0}).toDF("feature_a", "feature_b", "n", "spearman_rho")


def label_correlation_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for feature-label correlations strong enough to indicate target leakage."""
    return association.label_correlations(
        Inputs(spark, data_dir).feature_table(), FEATURES.quantitative
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quantitative feature's mutual information with the label, capturing nonlinear dependence too."""
    return association.label_information(
        Inputs(spark, data_dir).feature_table(), FEATURES.quantitative
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        _load_patients(spark, data_dir).select(ENCOUNTER_ID, LABEL, *PATIENT_PROFILE)
    )


def cluster_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group patients into 2 to 6 clusters without using the label, and write the silhouette score for each k."""
    patients = _load_profiles(spark, data_dir)
    clustering = Clustering.fit(patients, PATIENT_PROFILE)
    with publish(spark, output) as version:
        version.write_json("silhouettes", clustering.silhouettes)
    return clustering.assign(patients).select(
        ENCOUNTER_ID,
        F.lit(clustering.k).alias("k"),
        "cluster_no",
        F.lit(clustering.silhouettes[clustering.k]).alias("silhouette"),
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score for each k from 2 to 6, marking the selected k."""
    clustering = Clustering.fit(_load_profiles(spark, data_dir), PATIENT_PROFILE)
    rows = [
        (k, silhouette, k == clustering.k)
        for k, silhouette in clustering.silhouettes.items()
    ]
    return create_small_dataframe(
        spark, rows, "k int, silhouette double, is_chosen boolean"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, readmission rate and feature means of each patient cluster."""
    patients = _load_profiles(spark, data_dir)
    return aggregate_by(
        Clustering.fit(patients, PATIENT_PROFILE).assign(patients),
        ["cluster_no"],
        {
            "n": "count(*)",
            "readmit_rate": f"avg({LABEL})",
            "mean_age": "avg(age_midpoint)",
            "mean_stay": "avg(time_in_hospital)",
            "mean_meds": "avg(num_medications)",
            "mean_prior_inpatient": "avg(number_inpatient)",
            "mean_diagnoses": "avg(number_diagnoses)",
        },
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each patient onto the first two principal components."""
    return with_principal_components(
        _load_profiles(spark, data_dir), PATIENT_PROFILE
    ).drop(LABEL, *PATIENT_PROFILE)
