"""DuckDB SQL for the queries on recorded splits."""

from stayrisk.plans.inputs_sql import FIRST_STAYS, with_split

SPLIT_SUMMARY = f"""
SELECT split, count(*) AS n_rows, round_even(10000 * n_rows / sum(n_rows) OVER (), 0) / 10000 AS share,
       sum(label)::BIGINT AS positives, round_even(10000 * positives / n_rows, 0) / 10000 AS positive_rate
FROM ({with_split(FIRST_STAYS)}) GROUP BY split
"""

CLASS_WEIGHTS = f"""
SELECT encounter_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
       if(label = 0, 1, sum(1 - label) OVER () / sum(label) OVER ()) AS boost_weight
FROM ({with_split(FIRST_STAYS)}) WHERE trains
"""

LEAKAGE_CHECKLIST = f"""
WITH cohort AS MATERIALIZED (SELECT patient_nbr, label, trains FROM ({with_split(FIRST_STAYS)})),
members AS MATERIALIZED (
    SELECT patient_nbr, 'train' AS split FROM cohort WHERE trains
    UNION
    SELECT patient_nbr, split FROM model_scores JOIN encounters USING (encounter_id) WHERE split IN ('val', 'test')
),
counts(check_name, observed) AS (
    SELECT a || '_' || b || '_overlap', (
        SELECT count(*) FROM members AS x JOIN members AS y USING (patient_nbr) WHERE x.split = a AND y.split = b
    )
    FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) AS sides(a, b)
    UNION ALL
    SELECT 'uncovered_patients', count(*) FROM cohort ANTI JOIN members USING (patient_nbr)
    UNION ALL
    SELECT 'foreign_patients', count(DISTINCT patient_nbr) FROM members ANTI JOIN cohort USING (patient_nbr)
),
gaps(check_name, observed) AS (
    SELECT 'test_share_gap',
           abs(0.2 - avg((patient_nbr IN (SELECT patient_nbr FROM members WHERE split = 'test'))::INTEGER))
    FROM cohort
    UNION ALL
    SELECT 'class_balance_gap', max(abs(rate - (SELECT avg(label) FROM cohort)))
    FROM (SELECT avg(label) AS rate FROM members JOIN cohort USING (patient_nbr) GROUP BY split)
)
SELECT check_name, observed::DOUBLE AS observed, observed = 0 AS passed FROM counts
UNION ALL
SELECT check_name, observed, observed < 0.01 FROM gaps
"""
