"""DuckDB SQL for the scoring queries. Models are stored as tables and joined to the feature rows."""

from stayrisk.columns import FEATURES, INTEGER_TYPES
from stayrisk.plans.evaluation_sql import (
    CAPACITY_IMPACT_SELECT,
    DECISION_METRICS,
    RANKING_METRICS_SELECT,
)
from stayrisk.plans.ingestion_sql import ALIGNED_RECORDS
from stayrisk.plans.inputs_sql import (
    CASES,
    DECISION,
    FEATURE_TABLE,
    USABLE_LIVE_SCORES,
    stay_features_sql,
    unpivot_sql,
    with_split,
)
from stayrisk.plans.serving import SCENARIOS, VALIDATED_METRICS


def encoded_terms_sql(features_sql: str, key: str) -> str:
    """Build SQL returning (``key``, term, coefficient, z) for each feature row and linear model term."""
    return f"""
    WITH subjects AS MATERIALIZED ({features_sql})
    SELECT subjects.{key}, term, coefficient, (least(greatest(
               coalesce(
                   CASE WHEN category IS NULL THEN numbers.value
                        WHEN levels.feature IS NOT NULL THEN (coalesce(levels.value, 'Unknown') = category)::DOUBLE END,
                   fill_value
               ), clip_low), clip_high) - center) / if(spread = 0, 1, spread) AS z
    FROM (SELECT {key}, unnest((SELECT list(term) FROM model_terms)) AS term FROM subjects) AS subjects
    JOIN model_terms USING (term)
    LEFT JOIN ({unpivot_sql("FROM subjects", FEATURES.quantitative, "DOUBLE", key)}) AS numbers
        ON numbers.{key} = subjects.{key} AND numbers.feature = model_terms.feature
    LEFT JOIN ({unpivot_sql("FROM subjects", FEATURES.nominal, "VARCHAR", key)}) AS levels
        ON levels.{key} = subjects.{key} AND levels.feature = model_terms.feature
    """


def _linear_scores_sql(features_sql: str, key: str) -> str:
    return f"SELECT {key}, 1 / (1 + exp(-sum(coefficient * z))) AS score FROM ({encoded_terms_sql(features_sql, key)}) GROUP BY ALL"


RECORD_FEATURES = stay_features_sql(
    f"SELECT *, NULL AS weight FROM ({ALIGNED_RECORDS})"
)

ROUTED_DISCHARGES = f"""
SELECT DISTINCT message_id, encounter_id, patient_nbr, score, {DECISION} AS decision
FROM ({_linear_scores_sql(RECORD_FEATURES, "message_id")}) JOIN discharge_feed USING (message_id)
"""

WITH_LEAF_TESTS = f"""
WITH patients AS MATERIALIZED ({FEATURE_TABLE}),
numbers AS MATERIALIZED ({unpivot_sql("FROM patients", FEATURES.quantitative, "DOUBLE")}),
leaves AS MATERIALIZED (
    FROM tree_leaves
    WHERE [t FOR t IN tests IF t.feature IS NULL OR t.cut IS NULL OR t.above IS NULL OR t.fraction IS NULL] = []
),
branches AS MATERIALIZED (SELECT leaf_id, unnest(tests, recursive := true) FROM leaves),
tested AS (
    SELECT encounter_id, leaf_id, feature, bool_and(coalesce(value > cut, false) = above) AS holds,
           product(fraction) AS fraction
    FROM (SELECT encounter_id, unnest((SELECT list(leaf_id) FROM leaves)) AS leaf_id FROM patients)
    LEFT JOIN branches USING (leaf_id) LEFT JOIN numbers USING (encounter_id, feature)
    GROUP BY encounter_id, leaf_id, feature
)
"""

TREE_SCORES = f"""
{WITH_LEAF_TESTS},
reached AS (SELECT encounter_id, leaf_id FROM tested GROUP BY ALL HAVING coalesce(bool_and(holds), true))
SELECT encounter_id, count(leaf_id)::INTEGER AS n_leaves, coalesce(sum(leaf_value), 0) AS log_odds,
       1 / (1 + exp(-log_odds)) AS score
FROM patients LEFT JOIN reached USING (encounter_id) LEFT JOIN leaves USING (leaf_id) GROUP BY encounter_id
"""

DAILY_WORKLIST = f"""
SELECT scored_at::DATE AS call_date,
       row_number() OVER (PARTITION BY call_date ORDER BY score DESC, encounter_id DESC) AS call_rank,
       count(*) OVER (PARTITION BY call_date) AS n_discharges, encounter_id, patient_nbr, score, {DECISION} AS decision
FROM ({USABLE_LIVE_SCORES})
QUALIFY call_rank <= greatest(1, round_even(n_discharges / 10, 0))
"""

ROUTING_SUMMARY = f"""
SELECT {DECISION} AS decision, count(*) AS n, avg(label) AS readmit_rate, n / sum(n) OVER () AS share
FROM ({CASES}) WHERE model = 'stacking' AND split = 'test' GROUP BY decision
"""

_VALIDATED_COLUMNS = ["n_test", *VALIDATED_METRICS]

RUN_VALIDATION = f"""
WITH test_patients AS MATERIALIZED (FROM ({with_split(FEATURE_TABLE)}) WHERE split = 'test'),
cases AS MATERIALIZED (
    SELECT 'reported' AS model, split, encounter_id, score, label, 0.655::DOUBLE AS threshold
    FROM ({CASES} WHERE model = 'logistic' AND split = 'test')
    UNION ALL
    SELECT 'recomputed', split, encounter_id, score, label, 0.655
    FROM ({_linear_scores_sql("FROM test_patients", "encounter_id")}) JOIN test_patients USING (encounter_id)
),
metrics AS (
    FROM (SELECT model, count(*) AS n_test, {DECISION_METRICS} FROM cases GROUP BY model)
    JOIN ({RANKING_METRICS_SELECT}) USING (model) JOIN ({CAPACITY_IMPACT_SELECT}) USING (model, n)
),
sides AS MATERIALIZED (
    SELECT feature AS check_name,
           coalesce(max(value) FILTER (model = 'reported'), if(feature = 'n_test', 0, NULL)) AS reported,
           coalesce(max(value) FILTER (model = 'recomputed'), if(feature = 'n_test', 0, NULL)) AS recomputed
    FROM unnest({_VALIDATED_COLUMNS}) AS listed(feature)
    LEFT JOIN ({unpivot_sql("FROM metrics", _VALIDATED_COLUMNS, "DOUBLE", keep="model")}) USING (feature)
    GROUP BY feature
)
SELECT *, coalesce(abs(reported - recomputed) <= 0.000001, false) AS passed FROM sides
UNION ALL
SELECT 'beats_random', reported, recomputed, coalesce(reported > 0.55, false) FROM sides WHERE check_name = 'roc_auc'
UNION ALL
SELECT 'not_too_good', reported, recomputed, coalesce(reported < 0.85, false) FROM sides WHERE check_name = 'roc_auc'
"""

_SCENARIO_LIST = ", ".join(
    f"('{name}', '{value}')" for name, values in SCENARIOS.items() for value in values
)
_ALTERED_FIELDS = ", ".join(
    f"if(field_name = '{name}', try_cast(field_value AS {INTEGER_TYPES.get(name, 'VARCHAR')}), {name}) AS {name}"
    for name in SCENARIOS
)

SCENARIO_EFFECTS = f"""
WITH altered AS MATERIALIZED (
    SELECT row_number() OVER () AS case_no, * REPLACE ({_ALTERED_FIELDS}), NULL AS weight
    FROM (
        SELECT *, unnest([{_SCENARIO_LIST}]::STRUCT(field_name VARCHAR, field_value VARCHAR)[], recursive := true)
        FROM ({ALIGNED_RECORDS})
    )
),
rescored AS (SELECT *, {DECISION} AS decision FROM ({_linear_scores_sql(stay_features_sql("FROM altered"), "case_no")}))
SELECT field_name, field_value, count(*) AS n, avg(new.score) AS mean_score, avg(old.score) AS mean_actual_score,
       count(*) FILTER (new.decision = 'FLAG') AS n_flag, count(*) FILTER (new.decision = 'ESCALATE') AS n_escalate,
       count(*) FILTER (new.decision = 'ROUTINE') AS n_routine,
       count(*) FILTER (new.decision != old.decision) AS n_rerouted
FROM altered JOIN rescored AS new USING (case_no) JOIN ({ROUTED_DISCHARGES}) AS old USING (message_id)
GROUP BY ALL
"""


def _quarterly_counts_sql(
    features: tuple[str, ...], sql_type: str, value_sql: str
) -> str:
    """Build SQL counting each feature value per quarter in ``records`` and in ``training``."""
    return f"""
    SELECT quarter_start, feature, {value_sql} AS level,
           count(*) FILTER (is_new) AS new, count(*) FILTER (NOT is_new) AS old
    FROM ({unpivot_sql("FROM records UNION ALL BY NAME FROM training", features, sql_type, "quarter_start, is_new")})
    GROUP BY ALL
    """


FEATURE_DRIFT = f"""
WITH latest AS (
    FROM ({RECORD_FEATURES}) JOIN (SELECT DISTINCT message_id, received_at, discharged_at FROM discharge_feed)
    USING (message_id)
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC, message_id DESC) = 1
),
records AS MATERIALIZED (
    SELECT *, date_trunc('quarter', discharged_at)::DATE AS quarter_start, true AS is_new
    FROM latest WHERE discharged_at IS NOT NULL
),
training AS MATERIALIZED (
    SELECT *, unnest((SELECT list(DISTINCT quarter_start) FROM records)) AS quarter_start, false AS is_new
    FROM ({FEATURE_TABLE}) ANTI JOIN holdout_patients USING (patient_nbr)
),
levels AS (
    SELECT * EXCLUDE (level), level = 'Unknown' AS is_missing, old = 0 AS is_unseen, true AS is_nominal,
           abs(new / sum(new) OVER whole - old / nullif(sum(old) OVER whole, 0)) AS gap
    FROM ({_quarterly_counts_sql(FEATURES.nominal, "VARCHAR", "coalesce(value, 'Unknown')")})
    WINDOW whole AS (PARTITION BY quarter_start, feature)
),
numbers AS (
    SELECT * EXCLUDE (level), level IS NULL AS is_missing, false AS is_nominal,
           level NOT BETWEEN min(level) FILTER (old > 0) OVER whole AND max(level) FILTER (old > 0) OVER whole
               AS is_unseen,
           if(level IS NULL, NULL, abs(
               sum(new) OVER lower / nullif(sum(new) OVER whole, 0)
               - sum(old) OVER lower / nullif(sum(old) OVER whole, 0)
           )) AS gap
    FROM ({_quarterly_counts_sql(FEATURES.quantitative, "DOUBLE", "value")})
    WINDOW whole AS (PARTITION BY quarter_start, feature, level IS NULL), lower AS (whole ORDER BY level)
)
SELECT quarter_start, feature, sum(new)::BIGINT AS n, sum(new * is_missing::INT) / sum(new) AS missing_rate,
       sum(old * is_missing::INT) / nullif(sum(old), 0) AS train_missing_rate,
       (sum(new * is_unseen::INT) FILTER (gap IS NOT NULL))::BIGINT AS n_unseen,
       if(any_value(is_nominal), sum(gap) / 2, max(gap)) AS distance
FROM (FROM levels UNION ALL BY NAME FROM numbers) GROUP BY quarter_start, feature
"""
