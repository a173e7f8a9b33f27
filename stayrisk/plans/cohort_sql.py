"""DuckDB SQL for the cohort queries."""

from stayrisk.columns import CODE_COLUMNS, ENCOUNTER_COLUMNS
from stayrisk.operators.cleaning import AUDIT_REASONS
from stayrisk.plans.ingestion_sql import LOADED_STAYS
from stayrisk.plans.inputs_sql import (
    CODE_LISTS,
    COHORT,
    FIRST_STAYS,
    TYPED_STAYS,
    decoded_stays_sql,
    eligible_stays_sql,
    unpivot_sql,
)

CLEAN_STAYS = decoded_stays_sql(
    f"SELECT DISTINCT * FROM ({eligible_stays_sql(TYPED_STAYS)})"
)

CLEANING_AUDIT = f"""
WITH typed AS ({TYPED_STAYS}),
steps(step_no, step_name, rows_after) AS (
    SELECT 1, 'raw', count(*) FROM typed
    UNION ALL
    SELECT 2, 'drop_expired_hospice', count(*) FROM typed
    WHERE coalesce(discharge_disposition_id, 0) NOT IN (11, 13, 14, 19, 20, 21)
    UNION ALL
    SELECT 3, 'drop_invalid_gender', count(*) FROM ({eligible_stays_sql("FROM typed")})
    UNION ALL
    SELECT 4, 'deduplicate_patients', count(DISTINCT patient_nbr) FROM ({eligible_stays_sql("FROM typed")})
)
SELECT step_no, step_name, lag(rows_after, 1, rows_after) OVER (ORDER BY step_no) AS rows_before, rows_after,
       rows_before - rows_after AS rows_dropped,
       coalesce(round_even(10000 * rows_dropped / nullif(rows_before, 0), 0) / 100, 0) AS pct_dropped,
       {list(AUDIT_REASONS.values())}[step_no] AS reason
FROM steps
"""

_COHORT_COLUMNS = [
    *(name for name in ENCOUNTER_COLUMNS if name != "weight"),
    "label",
    *(f"{code}_desc" for code in CODE_COLUMNS),
    "weight_recorded",
    "payer_unknown",
    "specialty_unknown",
]

CONSTANT_COLUMNS = f"""
SELECT feature AS column_name, count(*) = 1 AS is_constant, if(is_constant, min(value), NULL) AS only_value
FROM (SELECT DISTINCT feature, value FROM ({unpivot_sql(COHORT, _COHORT_COLUMNS, "VARCHAR")}))
GROUP BY feature
"""

EXCLUSION_REPORT = f"""
WITH counted AS (
    SELECT code, count(discharge_disposition_id) AS n_rows
    FROM unnest([11, 13, 14, 19, 20, 21]) AS listed(code) LEFT JOIN ({TYPED_STAYS}) ON discharge_disposition_id = code
    GROUP BY code
)
SELECT code, coalesce(description, '?') AS meaning, n_rows, (sum(n_rows) OVER ())::BIGINT AS total_excluded,
       100 * total_excluded / (SELECT count(*) FROM encounters) AS pct_excluded
FROM counted LEFT JOIN (FROM ({CODE_LISTS}) WHERE column_name = 'discharge_disposition_id') USING (code)
"""

MERGED_COHORT = f"""
WITH candidates AS (
    SELECT patient_nbr, encounter_id, label, true AS is_stored FROM ({FIRST_STAYS})
    UNION ALL
    SELECT patient_nbr, encounter_id, label, false FROM ({eligible_stays_sql(LOADED_STAYS)})
    WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL
),
winners AS (
    SELECT *, max(encounter_id) FILTER (is_stored) OVER (PARTITION BY patient_nbr) AS stored_id FROM candidates
    QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id, is_stored DESC, label DESC) = 1
)
SELECT patient_nbr, encounter_id, label,
       CASE WHEN is_stored THEN 'kept' WHEN stored_id IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action,
       if(is_stored, NULL, stored_id) AS previous_encounter_id
FROM winners
"""
