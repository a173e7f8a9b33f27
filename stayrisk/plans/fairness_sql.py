"""DuckDB SQL for the fairness queries."""

from stayrisk.plans.evaluation_sql import RANK_SUM_AUC
from stayrisk.plans.inputs_sql import (
    FIRST_STAYS,
    PAYER_GROUP,
    SERVING_CASES,
    STAY_FACTS,
    USABLE_LIVE_SCORES,
    average_rank,
    unpivot_sql,
    with_split,
)


def _subgroup_metrics_sql(cases_sql: str, period_expr: str) -> str:
    attributes = ["race", "gender", "age_band", "payer_group"]
    unpivoted_cases = unpivot_sql(
        cases_sql, attributes, "VARCHAR", f"{period_expr} AS era, score, label"
    )
    return f"""
    SELECT era, feature AS attribute, value AS group_name, count(*) AS n, avg(label) AS positive_rate,
           avg(score) AS mean_score, n >= 100 AND min(label) < max(label) AS reliable,
           if(reliable, avg(flagged), NULL) AS selection_rate,
           if(reliable, avg(flagged) FILTER (label = 1), NULL) AS tpr,
           if(reliable, avg(flagged) FILTER (label = 0), NULL) AS fpr,
           if(reliable, avg(label) FILTER (flagged = 1), NULL) AS ppv,
           if(reliable, {RANK_SUM_AUC}, NULL) AS roc_auc
    FROM (
        SELECT *, (score >= 0.655)::INTEGER AS flagged, {average_rank("score", "era, feature, value")} AS place
        FROM ({unpivoted_cases}) WHERE value IS NOT NULL
    )
    GROUP BY era, feature, value
    """


SENSITIVE_EXTRACT = f"""
SELECT patient_nbr, coalesce(race, 'Unknown') AS race, gender, age AS age_band, {PAYER_GROUP} AS payer_group
FROM ({with_split(FIRST_STAYS)}) WHERE split = 'test'
"""

SUBGROUP_METRICS = f"SELECT * EXCLUDE (era, mean_score) FROM ({_subgroup_metrics_sql(SERVING_CASES, 'split')})"

FAIRNESS_GAPS = f"""
SELECT attribute, count(*) AS n_groups, max(selection_rate) - min(selection_rate) AS demographic_parity_difference,
       min(selection_rate) / nullif(max(selection_rate), 0) AS disparate_impact_ratio,
       coalesce(disparate_impact_ratio >= 0.8, false) AS passes_four_fifths_rule,
       max(tpr) - min(tpr) AS equal_opportunity_difference,
       greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS equalised_odds_difference,
       max(roc_auc) - min(roc_auc) AS auc_gap,
       first(group_name ORDER BY roc_auc DESC, n DESC, group_name) AS best_group,
       first(group_name ORDER BY roc_auc, n DESC, group_name) AS worst_group
FROM ({SUBGROUP_METRICS}) WHERE reliable GROUP BY attribute HAVING n_groups >= 2
"""

EQUAL_RECALL_THRESHOLDS = f"""
SELECT race, count(*) AS n, k / 200 AS group_threshold, avg(flagged) FILTER (label = 1) AS achieved_tpr,
       avg(flagged) AS selection_rate, avg(label) FILTER (flagged = 1) AS ppv
FROM (SELECT race, label, unnest(range(4, 181)) AS k, (score >= k / 200)::INTEGER AS flagged FROM ({SERVING_CASES}))
GROUP BY race, k HAVING n >= 100 AND sum(label) >= 10
QUALIFY row_number() OVER (PARTITION BY race ORDER BY abs(100 * sum(flagged * label) - 55 * sum(label)), k) = 1
"""

CALIBRATION_BY_RACE = f"""
WITH cases AS MATERIALIZED ({SERVING_CASES}),
edges AS (
    SELECT DISTINCT sorted[1 + fifths // 5]
        + (sorted[1 + (fifths + 4) // 5] - sorted[1 + fifths // 5]) * (fifths % 5) / 5 AS edge
    FROM (SELECT list(score ORDER BY score) AS sorted, (count(*) - 1) * unnest(range(1, 5)) AS fifths FROM cases)
    WHERE edge > sorted[1]
)
SELECT race, bin_no, count(*) AS n, avg(score) AS mean_pred, avg(label) AS observed,
       abs(mean_pred - observed) AS calibration_error,
       avg(calibration_error) OVER (PARTITION BY race) AS race_mean_error,
       max(calibration_error) OVER (PARTITION BY race) AS race_max_error
FROM (SELECT *, (SELECT count(*) FROM edges WHERE edge < score)::INTEGER AS bin_no FROM cases)
GROUP BY race, bin_no
"""

_LIVE_CASES = f"FROM ({USABLE_LIVE_SCORES}) JOIN ({STAY_FACTS}) USING (encounter_id)"

QUARTERLY_DRIFT = f"""
SELECT era AS quarter_start, live.* EXCLUDE (era, fpr, ppv),
       live.selection_rate / nullif(max(live.selection_rate) OVER (PARTITION BY era, attribute), 0) AS impact_ratio,
       baseline.selection_rate AS baseline_selection_rate, baseline.roc_auc AS baseline_auc
FROM ({_subgroup_metrics_sql(_LIVE_CASES, "date_trunc('quarter', scored_at)::DATE")}) AS live
LEFT JOIN ({SUBGROUP_METRICS}) AS baseline USING (attribute, group_name)
"""
