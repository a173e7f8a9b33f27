"""DuckDB SQL for the evaluation queries, using row-level ranking and a brute-force threshold sweep."""

from stayrisk.plans.inputs_sql import (
    CASES,
    USABLE_SCORES,
    average_rank,
    correlation_or_null,
)

# Mann-Whitney form of the AUC. Expects each case's average rank in the `place` column.
RANK_SUM_AUC = "(sum(label * place) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

RANKING_METRICS_SELECT = f"""
SELECT model, split, count(*) AS n, sum(label)::BIGINT AS positives, {RANK_SUM_AUC} AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS pr_auc, avg((score - label) ** 2) AS brier
FROM (
    SELECT *, {average_rank("score", "model, split")} AS place,
           avg(label) OVER (PARTITION BY model, split ORDER BY score DESC) AS precision_here
    FROM cases
)
GROUP BY model, split
"""

CAPACITY_IMPACT_SELECT = """
SELECT model, n, n_called, avg(label) AS base_rate, avg(label) FILTER (place <= n_called) AS precision_at_10pct,
       precision_at_10pct / nullif(base_rate, 0) AS lift_at_10pct, 100 * precision_at_10pct AS reached_per_1000,
       100 * base_rate AS random_per_1000, reached_per_1000 - random_per_1000 AS additional_per_1000
FROM (
    SELECT *, count(*) OVER (PARTITION BY model) AS n, greatest(1, round_even(n / 10, 0))::BIGINT AS n_called,
           row_number() OVER (PARTITION BY model ORDER BY score DESC, encounter_id DESC) AS place
    FROM cases WHERE split = 'test'
)
GROUP BY model, n, n_called
"""

DECISION_METRICS = """
    count(*) FILTER (score >= threshold AND label = 1) AS tp, count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 1) AS fn, count(*) FILTER (score < threshold AND label = 0) AS tn,
    (15000 * fn + 75 * (tp + fp)) / count(*) AS expected_cost, (tp + fp) / count(*) AS flagged_rate,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    tn / greatest(tn + fp, 1) AS specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
"""

_WITH_CASES = f"WITH cases AS MATERIALIZED ({CASES})"

RANKING_METRICS = f"{_WITH_CASES} {RANKING_METRICS_SELECT}"
CAPACITY_IMPACT = f"{_WITH_CASES} {CAPACITY_IMPACT_SELECT}"

THRESHOLD_SWEEP = f"""
SELECT * EXCLUDE (specificity) FROM (
    SELECT model, grid_no, threshold, {DECISION_METRICS}, 10 * (tp + fp) <= count(*) AS feasible
    FROM (SELECT model, score, label, unnest(range(4, 397))::INTEGER AS grid_no, grid_no / 400 AS threshold
          FROM ({CASES}) WHERE split = 'val')
    GROUP BY model, grid_no, threshold
)
"""

THRESHOLD_REGIMES = f"""
WITH sweep AS MATERIALIZED (
    FROM ({THRESHOLD_SWEEP}) WHERE model = (
        SELECT model FROM ({RANKING_METRICS}) WHERE split = 'val' ORDER BY roc_auc DESC NULLS LAST, model LIMIT 1
    )
)
SELECT regime, model, threshold, flagged_rate, recall, "precision", expected_cost FROM (
    (SELECT 'unconstrained' AS regime, * FROM sweep ORDER BY expected_cost, threshold LIMIT 1)
    UNION ALL
    (SELECT 'capacity', * FROM sweep ORDER BY feasible DESC, expected_cost, threshold LIMIT 1)
    UNION ALL
    SELECT 'default', * FROM sweep WHERE grid_no = 200
)
"""

MODEL_COMPARISON = f"""
{_WITH_CASES},
chosen AS (
    SELECT model, unnest(['capacity', 'default']) AS regime,
           unnest([first(threshold ORDER BY feasible DESC, expected_cost, threshold), 0.5]) AS threshold
    FROM ({THRESHOLD_SWEEP}) GROUP BY model
),
decided AS (
    SELECT model, regime, threshold, {DECISION_METRICS}
    FROM cases JOIN chosen USING (model) WHERE split = 'test' GROUP BY model, regime, threshold
),
ranked AS MATERIALIZED ({RANKING_METRICS_SELECT})
SELECT decided.* EXCLUDE (flagged_rate), test.roc_auc, test.pr_auc, test.brier, precision_at_10pct, lift_at_10pct,
       decided.model = first(decided.model) OVER (ORDER BY val.roc_auc DESC NULLS LAST, decided.model) AS is_best
FROM decided
JOIN ({CAPACITY_IMPACT_SELECT}) USING (model)
JOIN ranked AS test ON test.model = decided.model AND test.split = 'test'
JOIN ranked AS val ON val.model = decided.model AND val.split = 'val'
"""

MCNEMAR_TEST = f"""
WITH cuts AS MATERIALIZED (
    SELECT model, threshold FROM ({MODEL_COMPARISON}) WHERE regime = 'capacity' AND model IN ('stacking', 'logistic')
),
verdicts AS MATERIALIZED (
    SELECT encounter_id, model, (score >= threshold) = (label = 1) AS is_right
    FROM ({CASES}) JOIN cuts USING (model) WHERE split = 'test'
),
counts AS (
    SELECT count(*) AS n, count(*) FILTER (a.is_right AND NOT b.is_right) AS n01,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS n10, n01 + n10 AS tosses
    FROM verdicts AS a JOIN verdicts AS b USING (encounter_id) WHERE a.model = 'stacking' AND b.model = 'logistic'
)
SELECT n, n01, n10, least(1, 2 * list_sum([
           exp(lgamma(tosses + 1) - lgamma(heads + 1) - lgamma(tosses - heads + 1) - tosses * ln(2))
           FOR heads IN range(least(n01, n10) + 1)
       ])) AS p_value, p_value < 0.05 AS significant
FROM counts WHERE (SELECT count(*) FROM cuts) = 2
"""

CURVE_POINTS = f"""
SELECT model, row_number() OVER downwards AS point_no, score AS threshold,
       (sum(sum(label)) OVER downwards)::BIGINT AS tp, (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
       tp / nullif(sum(sum(label)) OVER (PARTITION BY model), 0) AS tpr,
       fp / nullif(sum(sum(1 - label)) OVER (PARTITION BY model), 0) AS fpr, tp / (tp + fp) AS "precision"
FROM ({CASES}) WHERE split = 'test' GROUP BY model, score WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
"""

CALIBRATION_CURVE = f"""
WITH tested AS MATERIALIZED ({CASES} WHERE split = 'test'),
deciles AS (
    SELECT model, [
        sorted[1 + tenths // 10] + (sorted[1 + (tenths + 9) // 10] - sorted[1 + tenths // 10]) * (tenths % 10) / 10
        FOR tenths IN [(len(sorted) - 1) * j FOR j IN range(1, 10)]
    ] AS edges
    FROM (SELECT model, list(score ORDER BY score) AS sorted FROM tested GROUP BY model)
)
SELECT model, len([edge FOR edge IN edges IF edge < score])::INTEGER AS bin_no, count(*) AS n,
       avg(score) AS mean_pred, avg(label) AS observed
FROM tested JOIN deciles USING (model) GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH tested AS MATERIALIZED ({USABLE_SCORES} AND split = 'test'),
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, a.score AS x, b.score AS y
    FROM tested AS a JOIN tested AS b ON a.encounter_id = b.encounter_id AND a.model < b.model
)
SELECT model_a, model_b, count(*) AS n, {correlation_or_null("rank_x", "rank_y")} AS spearman_rho,
       {correlation_or_null("x", "y")} AS pearson_r, avg(abs(x - y)) AS mean_abs_diff
FROM (
    SELECT *, {average_rank("x", "model_a, model_b")} AS rank_x, {average_rank("y", "model_a, model_b")} AS rank_y
    FROM pairs
)
GROUP BY ALL
"""

SOFT_VOTE = f"""
SELECT encounter_id, split, avg(score) AS score FROM ({USABLE_SCORES})
WHERE model IN ('logistic', 'random_forest', 'boosted_depthwise', 'boosted_leafwise')
GROUP BY encounter_id, split HAVING count(*) = 4
"""
