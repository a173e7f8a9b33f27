"""Base views over the input tables, shared by the queries."""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import FEATURES, LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.explain.registry import DEFAULT_REGISTRY
from stayrisk.functions.sql import with_expressions, is_in
from stayrisk.learning.leaf_model import LeafModel
from stayrisk.learning.linear_terms import LinearTerms
from stayrisk.operators.cleaning import (
    all_eligible_stays,
    decode_codes,
    first_eligible_stays,
    mark_missing_values,
    type_columns,
)
from stayrisk.operators.fairness import SENSITIVE_ATTRIBUTES
from stayrisk.operators.features import with_features
from stayrisk.operators.scores import get_valid_scores, with_outcomes
from stayrisk.operators.splitting import stratified_split, with_recorded_split
from stayrisk.runtime import materialise, create_small_dataframe
from stayrisk.session import apply_task_limits, scale_shuffle_partitions
from stayrisk.sources.code_lists import parse_code_lists
from stayrisk.sources.folders import Folder
from stayrisk.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``data_dir``. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        apply_task_limits(self.spark)

    def table(self, name: str) -> DataFrame:
        scale_shuffle_partitions(
            self.spark,
            Folder(self.spark, str(self.data_dir)).size_of(f"{name}.parquet"),
        )
        return read_table(self.spark, self.data_dir, name)

    def codes(self) -> DataFrame:
        return parse_code_lists(self.table("code_lines"))

    def typed_stays(self) -> DataFrame:
        """Return all input stays with typed columns, including duplicates."""
        return type_columns(self.table("encounters"))

    def first_stays(self) -> DataFrame:
        """Each patient's first eligible stay, typed and labelled, but otherwise as delivered."""
        return first_eligible_stays(self.table("encounters"))

    def cohort(self) -> DataFrame:
        """Return the first eligible stays with codes decoded and missing values marked."""
        return mark_missing_values(decode_codes(self.first_stays(), self.codes()))

    def clean_stays(self) -> DataFrame:
        """Return all eligible stays for each patient, cleaned in the same way as the cohort."""
        return mark_missing_values(
            decode_codes(all_eligible_stays(self.table("encounters")), self.codes())
        )

    def feature_table(self) -> DataFrame:
        return with_features(self.cohort())

    def with_split(self, patients: DataFrame) -> DataFrame:
        """Add ``split`` and ``is_held_out`` from the ``holdout_patients`` table."""
        return with_recorded_split(patients, self.table("holdout_patients"))

    def modelling_rows(self) -> DataFrame:
        """Return the cohort's IDs, label, model features and recorded split."""
        first_stays = first_eligible_stays(
            self.table("encounters"), annotate=self.with_split
        )
        patients = with_features(
            mark_missing_values(decode_codes(first_stays, self.codes()))
        )
        return patients.select(
            PATIENT_ID, ENCOUNTER_ID, LABEL, *FEATURES.names, "split", "is_held_out"
        )

    def modelling_table(self) -> DataFrame:
        """Materialise the modelling rows for reuse across multiple actions."""
        return materialise(self.modelling_rows())

    def fresh_split(self) -> DataFrame:
        """Return the cohort's IDs, label, features and sensitive attributes with a training run's stratified split."""
        features = with_expressions(
            self.feature_table(), {"age_band": SENSITIVE_ATTRIBUTES["age_band"]}
        )
        return stratified_split(
            materialise(
                features.select(
                    ENCOUNTER_ID, PATIENT_ID, LABEL, "age_band", *FEATURES.names
                )
            )
        )

    def cases(
        self, split: str | None = None, models: tuple[str, ...] | None = None
    ) -> DataFrame:
        """Return valid recorded scores joined to each stay's outcome and sensitive attributes."""
        scores = self.table("model_scores")
        if split:
            scores = scores.where(is_in("split", [split]))
        if models:
            scores = scores.where(is_in("model", models))
        return with_outcomes(get_valid_scores(scores), self.table("encounters"))

    def has_registry(self) -> bool:
        return Folder(self.spark, self.data_dir).has("feature_registry.parquet")

    def registry(self) -> DataFrame:
        """Load the site's registry of clinical expectations per feature, or warn and fall back to the default."""
        if self.has_registry():
            return self.table("feature_registry")
        warnings.warn(
            f"{self.data_dir} has no feature_registry; using the built-in expectations",
            stacklevel=2,
        )
        return create_small_dataframe(
            self.spark, DEFAULT_REGISTRY, SCHEMAS["feature_registry"]
        )

    def linear_model(self) -> LinearTerms:
        return LinearTerms.from_table(self.table("model_terms"))

    def boosted_model(self) -> LeafModel:
        return LeafModel.from_table(self.table("tree_leaves"))
