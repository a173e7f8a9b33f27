"""DuckDB SQL for the explanation queries."""

from stayrisk.plans.inputs_sql import FEATURE_TABLE, SERVING_CASES, correlation_or_null
from stayrisk.plans.serving_sql import (
    RECORD_FEATURES,
    WITH_LEAF_TESTS,
    encoded_terms_sql,
)

CASE_STUDIES = f"""
SELECT CASE WHEN score >= 0.655 THEN if(label = 1, 'true_positive', 'false_positive')
            ELSE if(label = 1, 'false_negative', 'true_negative') END AS case_type, encounter_id, score
FROM ({SERVING_CASES})
QUALIFY row_number() OVER (PARTITION BY case_type ORDER BY score, encounter_id)
    = if(score >= 0.655, count(*) OVER (PARTITION BY case_type), 1)
"""

_WITH_BASELINES = f"""
WITH cohort_terms AS MATERIALIZED ({encoded_terms_sql(FEATURE_TABLE, "encounter_id")}),
baselines AS (SELECT term, if(min(z) = max(z), min(z), favg(z)) AS baseline FROM cohort_terms GROUP BY term)
"""

GLOBAL_IMPORTANCE = f"""
{_WITH_BASELINES},
effects AS (
    SELECT term, avg(abs(contribution)) AS mean_abs_contribution,
           coalesce({correlation_or_null("z", "contribution")}, 0) AS direction
    FROM (SELECT term, z, coefficient * (z - baseline) AS contribution FROM cohort_terms JOIN baselines USING (term))
    GROUP BY term
)
SELECT term, (row_number() OVER (ORDER BY mean_abs_contribution DESC, term))::INTEGER AS importance_rank,
       mean_abs_contribution, direction,
       CASE WHEN direction > 0.05 THEN 'increases risk' WHEN direction < -0.05 THEN 'decreases risk' ELSE 'mixed' END
           AS effect
FROM effects QUALIFY importance_rank <= 20
"""

CLINICAL_WORDING = f"""
SELECT term, importance_rank, mean_abs_contribution, effect,
       if(regexp_matches(term, '^(a1c|glucose|num|discharged|time|insulin|med|diabetesmed|medical|weight)(_|$)'),
          'actionable', 'descriptive') AS lever,
       if(clinical_rationale != '', clinical_rationale, 'raw clinical field') AS clinical_meaning
FROM ({GLOBAL_IMPORTANCE}) LEFT JOIN feature_registry ON feature = term WHERE importance_rank <= 15
"""

TOP_REASONS = f"""
{_WITH_BASELINES}
SELECT message_id,
       (row_number() OVER (PARTITION BY message_id ORDER BY abs(coefficient * (z - baseline)) DESC, term))::INTEGER
           AS reason_rank,
       term, z AS encoded_value, coefficient * (z - baseline) AS contribution,
       sum(coefficient * baseline) OVER (PARTITION BY message_id) AS base_value,
       sum(coefficient * z) OVER (PARTITION BY message_id) AS log_odds
FROM ({encoded_terms_sql(RECORD_FEATURES, "message_id")}) JOIN baselines USING (term)
QUALIFY reason_rank <= 10
"""

# A leaf's value function is a product over features, so each coalition's Harsanyi dividend is also a product.
# Each dividend is split equally among the coalition's features.
_WITH_SHAPLEY_VALUES = f"""
{WITH_LEAF_TESTS},
outcomes AS MATERIALIZED (
    SELECT encounter_id, leaf_id,
           list_sort(list({{'feature': feature, 'holds': holds, 'fraction': fraction}})) AS players
    FROM tested WHERE feature IS NOT NULL GROUP BY ALL
),
dividends AS (
    SELECT leaf_id, players, [p.feature FOR p, i IN players IF coalition >> (i - 1) & 1 = 1] AS members,
           list_product([if(p.feature IN members, p.holds::DOUBLE - p.fraction, p.fraction) FOR p IN players]) AS worth
    FROM (SELECT *, unnest(range(1, 1 << len(players))) AS coalition
          FROM (SELECT DISTINCT leaf_id, players FROM outcomes))
),
shares AS (
    SELECT leaf_id, players, feature, sum(leaf_value * share) AS share
    FROM (SELECT leaf_id, players, unnest(members) AS feature, worth / len(members) AS share FROM dividends)
    JOIN leaves USING (leaf_id) GROUP BY ALL
),
shapley_values AS (
    SELECT encounter_id, feature, sum(share) AS contribution
    FROM outcomes JOIN shares USING (leaf_id, players) GROUP BY ALL
)
"""

TREE_SHAPLEY_VALUES = f"""
{_WITH_SHAPLEY_VALUES}
SELECT *, (SELECT sum(leaf_value * coalesce(list_product([t.fraction FOR t IN tests]), 1)) FROM leaves) AS base_value
FROM shapley_values
"""

EXPECTED_SIGN_CHECK = f"""
{_WITH_SHAPLEY_VALUES},
measured AS (
    SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
           coalesce({correlation_or_null("value", "contribution")}, 0) AS direction,
           CASE WHEN direction > 0.05 THEN 'up' WHEN direction < -0.05 THEN 'down' ELSE 'mixed' END AS measured_effect
    FROM shapley_values LEFT JOIN numbers USING (encounter_id, feature) GROUP BY feature
)
SELECT feature, expected_effect, mean_abs_contribution, direction, measured_effect,
       measured_effect = expected_effect AS agrees
FROM feature_registry FULL JOIN measured USING (feature)
"""
