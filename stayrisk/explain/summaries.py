"""Attribution summaries, cross-checks between methods, and clinical annotations, on tables with one row per term."""

from collections import defaultdict
from collections.abc import Collection, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.functions.decisions import effect_label
from stayrisk.functions.numeric import correlation
from stayrisk.functions.sql import with_expressions, is_in, aggregate_by
from stayrisk.runtime import create_small_dataframe

# Name prefixes of the features that a clinic can change: tests, treatment, length of stay and discharge destination.
ACTIONABLE_PREFIXES = (
    "a1c",
    "glucose",
    "num",
    "discharged",
    "time",
    "insulin",
    "med",
    "diabetesmed",
    "medical",
    "weight",
)
MIN_RANKED_FEATURES = 5


def compute_feature_effects(contributions_df: DataFrame) -> DataFrame:
    """Compute ``mean_abs_contribution`` and ``direction`` (the value-contribution correlation) per ``feature``."""
    return aggregate_by(
        contributions_df,
        ["feature"],
        {
            "mean_abs_contribution": "avg(abs(contribution))",
            "direction": f"coalesce({correlation('value', 'contribution')}, 0D)",
        },
    )


def rank_top_terms(effects_df: DataFrame, top: int = 20) -> DataFrame:
    """Rank the ``top`` terms by mean absolute contribution and label their effect direction."""
    sort_columns = [F.desc("mean_abs_contribution"), "term"]
    top_terms_df = effects_df.orderBy(*sort_columns).limit(top)
    ranked_df = top_terms_df.withColumn(
        "importance_rank", F.row_number().over(Window.orderBy(*sort_columns))
    )
    return ranked_df.selectExpr(
        "term",
        "importance_rank",
        "mean_abs_contribution",
        "direction",
        f"{effect_label('direction')} AS effect",
    )


def add_clinical_annotations(
    importance_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Label each term as actionable or descriptive, and add its clinical rationale from the registry."""
    is_actionable = is_in("substring_index(term, '_', 1)", ACTIONABLE_PREFIXES)
    return importance_df.join(
        registry_df.withColumnRenamed("feature", "term"), "term", "left"
    ).selectExpr(
        *importance_df.columns,
        f"IF({is_actionable}, 'actionable', 'descriptive') AS lever",
        "coalesce(nullif(clinical_rationale, ''), 'raw clinical field') AS clinical_meaning",
    )


def check_effect_directions(effects_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compare each feature's measured effect direction with the one that clinicians pre-registered."""
    joined_df = registry_df.select("feature", "expected_effect").join(
        effects_df, "feature", "full"
    )
    measured_df = with_expressions(
        joined_df, {"measured_effect": effect_label("direction", "up", "down")}
    )
    return with_expressions(
        measured_df, {"agrees": "measured_effect = expected_effect"}
    )


def get_source_feature(term: str, features: Collection[str]) -> str:
    """Return an encoded column's source feature by longest prefix match, or ``term`` if none matches."""
    return max(
        (name for name in features if f"{term}_".startswith(f"{name}_")),
        key=len,
        default=term,
    )


def compute_rank_agreement(
    importance_df: DataFrame,
    permutation_df: DataFrame,
    features: Collection[str],
    top: int = 15,
) -> DataFrame:
    """Return a one-row summary of rank agreement between attributions, summed per feature, and permutation importance."""
    attributions = defaultdict(float)
    for term, contribution in sorted(
        importance_df.select("term", "mean_abs_contribution").collect()
    ):
        attributions[get_source_feature(term, features)] += contribution
    auc_drops = dict(permutation_df.select("feature", "auc_drop").collect())

    def get_top_features(importances: Mapping[str, float]) -> list[str]:
        return sorted(importances, key=lambda name: (-importances[name], name))[:top]

    overlap = sorted(
        set(get_top_features(attributions)) & set(get_top_features(auc_drops))
    )
    ranks = (
        pd.DataFrame({"attributed": dict(attributions), "drop": auc_drops})
        .dropna()
        .rank()
    )
    is_rho_defined = len(ranks) >= MIN_RANKED_FEATURES and (ranks.nunique() > 1).all()
    rho = float(ranks["attributed"].corr(ranks["drop"])) if is_rho_defined else None
    return create_small_dataframe(
        importance_df.sparkSession,
        [
            (
                get_top_features(attributions),
                get_top_features(auc_drops),
                overlap,
                len(overlap),
                round(100 * len(overlap) / top, 1),
                rho,
            )
        ],
        "attribution_top array<string>, permutation_top array<string>, shared_features array<string>, "
        "overlap_count int, overlap_pct double, spearman_rho double",
    )
