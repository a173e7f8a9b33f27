"""DuckDB SQL for the exploration queries."""

from stayrisk.columns import FEATURES, ENCOUNTER_COLUMNS
from stayrisk.plans.exploration import HEAVY_TAILED, OFTEN_MISSING, RISK_CATEGORIES
from stayrisk.plans.inputs_sql import (
    FEATURE_TABLE,
    FIRST_STAYS,
    TYPED_STAYS,
    average_rank,
    correlation_or_null,
    stay_features_sql,
    unpivot_sql,
)

_POSITIVE = "coalesce(readmitted = '<30', false)::INTEGER"

MISSING_PROFILE = f"""
SELECT feature AS column_name, count(*) - count(value) AS n_missing, 100 * n_missing / count(*) AS pct_missing,
       (row_number() OVER (ORDER BY n_missing DESC, feature))::INTEGER AS missing_rank
FROM ({unpivot_sql(TYPED_STAYS, ENCOUNTER_COLUMNS, "VARCHAR")})
GROUP BY feature HAVING n_missing > 0
"""

MISSING_VS_OUTCOME = f"""
SELECT feature AS column_name, 100 * avg((value IS NULL)::INTEGER) AS pct_missing,
       avg({_POSITIVE}) FILTER (value IS NOT NULL) AS rate_when_recorded,
       avg({_POSITIVE}) FILTER (value IS NULL) AS rate_when_missing,
       rate_when_missing - rate_when_recorded AS difference
FROM ({unpivot_sql(TYPED_STAYS, OFTEN_MISSING, "VARCHAR", keep="readmitted")})
GROUP BY feature HAVING difference IS NOT NULL
"""

VALUE_FREQUENCIES = f"""
SELECT feature AS column_name, value AS value_text, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM ({unpivot_sql(TYPED_STAYS, ["readmitted", "gender", "discharge_disposition_id"], "VARCHAR")})
WHERE value IS NOT NULL GROUP BY feature, value
"""

_STAYS_PER_PATIENT = "SELECT count(DISTINCT encounter_id) AS n_encounters FROM encounters GROUP BY patient_nbr"

DUPLICATE_PROFILE = f"""
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({TYPED_STAYS}))) AS duplicate_rows,
       count(*) - count(DISTINCT encounter_id) AS duplicate_ids,
       count(DISTINCT patient_nbr) AS n_patients,
       (SELECT count(*) FROM ({_STAYS_PER_PATIENT}) WHERE n_encounters > 1) AS repeat_patients,
       (SELECT max(n_encounters) FROM ({_STAYS_PER_PATIENT})) AS max_encounters
FROM encounters
"""

ENCOUNTERS_PER_PATIENT = f"SELECT n_encounters, count(*) AS n_patients FROM ({_STAYS_PER_PATIENT}) GROUP BY ALL"

CLASS_BALANCE = f"""
SELECT 'raw' AS population, count(*) AS n, sum({_POSITIVE})::BIGINT AS positives, avg({_POSITIVE}) AS positive_rate
FROM encounters
UNION ALL
SELECT 'cohort', count(*), sum(label)::BIGINT, avg(label) FROM ({FIRST_STAYS})
"""

_HEAVY_TAILED_VALUES = unpivot_sql(FIRST_STAYS, HEAVY_TAILED, "DOUBLE")

COUNT_SUMMARY = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
       quantile_cont(value, 0.995) AS p995, max(value) AS maximum
FROM ({_HEAVY_TAILED_VALUES}) GROUP BY feature
"""

BOXPLOTS = f"""
WITH boxed AS (
    SELECT feature, value, quantile_cont(value, 0.25) OVER own AS q1, median(value) OVER own AS median,
           quantile_cont(value, 0.75) OVER own AS q3
    FROM ({_HEAVY_TAILED_VALUES}) WHERE value IS NOT NULL WINDOW own AS (PARTITION BY feature)
)
SELECT feature, q1, median, q3,
       least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM boxed GROUP BY feature, q1, median, q3
"""

RATE_BY_CATEGORY = f"""
SELECT feature AS attribute, value AS group_name, count(*) AS n, avg(label) AS readmit_rate,
       (row_number() OVER (PARTITION BY feature ORDER BY readmit_rate DESC, value))::INTEGER AS rate_rank,
       (SELECT avg(label) FROM ({FIRST_STAYS})) AS overall_rate
FROM ({unpivot_sql(stay_features_sql(FIRST_STAYS), RISK_CATEGORIES, "VARCHAR", keep="label")})
WHERE value IS NOT NULL GROUP BY feature, value HAVING n >= 100 QUALIFY rate_rank <= 12
"""

PRIOR_INPATIENT_GRADIENT = f"""
SELECT least(number_inpatient, 5) AS visits, count(*) AS n, avg(label) AS readmit_rate
FROM ({FIRST_STAYS}) WHERE number_inpatient IS NOT NULL GROUP BY visits
"""

_A1C_TESTING_AGGREGATES = """
    count(*) FILTER (a1c_tested = 0) AS n_not_measured, count(*) FILTER (a1c_tested = 1) AS n_measured,
    avg(label) FILTER (a1c_tested = 0) AS rate_not_measured, avg(label) FILTER (a1c_tested = 1) AS rate_measured
"""

RATES_BY_A1C_TESTING = f"""
WITH patients AS ({FEATURE_TABLE})
(SELECT diag_1_group, {_A1C_TESTING_AGGREGATES} FROM patients GROUP BY diag_1_group ORDER BY count(*) DESC, diag_1_group LIMIT 6)
UNION ALL
SELECT 'All', {_A1C_TESTING_AGGREGATES} FROM patients
"""

DIAGNOSIS_GROUP_SUMMARY = f"""
SELECT diag_1_group, count(*) AS patients, avg(label) AS readmit_rate, count(DISTINCT diag_1) AS distinct_codes
FROM ({stay_features_sql(FIRST_STAYS)}) GROUP BY diag_1_group
"""

FEATURE_RANK_CORRELATION = f"""
WITH cells AS MATERIALIZED ({unpivot_sql(FEATURE_TABLE, FEATURES.numeric, "DOUBLE")}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y, x + y IS NOT NULL AS complete
    FROM cells AS a JOIN cells AS b ON a.encounter_id = b.encounter_id AND a.feature < b.feature
),
ranked AS (
    SELECT *, {average_rank("x", "feature_a, feature_b, complete")} AS rank_x,
              {average_rank("y", "feature_a, feature_b, complete")} AS rank_y
    FROM pairs
)
SELECT feature_a, feature_b, count(*) FILTER (complete) AS n,
       {correlation_or_null("if(complete, rank_x, NULL)", "rank_y")} AS spearman_rho
FROM ranked GROUP BY ALL
"""

_QUANTITATIVE_VALUES = unpivot_sql(
    FEATURE_TABLE, FEATURES.quantitative, "DOUBLE", keep="label"
)

LABEL_CORRELATIONS = f"""
SELECT feature, count(value) AS n, {correlation_or_null("value", "label")} AS pearson_r,
       coalesce(abs(pearson_r) < 0.5, true) AS passed
FROM ({_QUANTITATIVE_VALUES}) GROUP BY feature
"""

MUTUAL_INFORMATION = f"""
WITH cells AS MATERIALIZED (SELECT feature, label, coalesce(value, 0) AS value FROM ({_QUANTITATIVE_VALUES})),
cuts AS (
    SELECT feature, [sorted[1 + (len(sorted) - 1) * j // 10] FOR j IN range(1, 10)] AS points
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells GROUP BY feature)
),
joint AS (
    SELECT feature, len([point FOR point IN points IF point < value]) AS bin_no, label, count(*) AS n
    FROM cells JOIN cuts USING (feature) GROUP BY ALL
),
shares AS (
    SELECT feature, bin_no, sum(n) OVER (PARTITION BY feature) AS everyone, n / everyone AS p,
           sum(n) OVER (PARTITION BY feature, bin_no) / everyone AS a,
           sum(n) OVER (PARTITION BY feature, label) / everyone AS b
    FROM joint
)
SELECT feature, count(DISTINCT bin_no)::INTEGER AS n_bins, greatest(0, sum(p * ln(p / (a * b)))) AS mutual_info
FROM shares GROUP BY feature
"""
