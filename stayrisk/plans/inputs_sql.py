"""DuckDB SQL for the views that the queries start from. Rules and constants are spelled out afresh on purpose."""

from collections.abc import Iterable

from stayrisk.columns import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    DIAGNOSES,
    DRUGS,
    FEATURES,
    ENCOUNTER_COLUMNS,
)

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)"


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """``template`` once per name, with ``#`` standing for the name."""
    return separator.join(template.replace("#", name) for name in names)


def as_integer(text: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS {kind}) END"


def typed_columns(names: Iterable[str]) -> str:
    return ", ".join(
        (
            f"{as_integer(name)} AS {name}"
            if name in CODE_COLUMNS + COUNT_COLUMNS
            else f"nullif({name}, '?') AS {name}"
        )
        for name in names
    )


def unpivot_sql(
    rows: str, names: Iterable[str], kind: str, keep: str = "encounter_id"
) -> str:
    """One (``keep``, feature, value) row per cell, nulls included."""
    cells = each(f"{{'feature': '#', 'value': #::{kind}}}", names)
    return f"SELECT {keep}, unnest([{cells}], recursive := true) FROM ({rows})"


def average_rank(value: str, group: str) -> str:
    ties = f"count(*) OVER (PARTITION BY {group}, {value})"
    return f"rank() OVER (PARTITION BY {group} ORDER BY {value}) + ({ties} - 1) / 2"


def correlation_or_null(x: str, y: str) -> str:
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE)"


TYPED_STAYS = f"SELECT encounter_id, patient_nbr, {typed_columns(ENCOUNTER_COLUMNS[2:])} FROM encounters"

CODE_LISTS = f"""
WITH trimmed AS (SELECT line_no, coalesce(trim(line_text, {WHITE_SPACE}), '') AS line FROM code_lines),
cells AS (
    SELECT line_no, line, trim(split_part(line, ',', 1), {WHITE_SPACE}) AS head,
           trim(trim(regexp_extract(line, '(?s),(.*)', 1), {WHITE_SPACE}), '"') AS tail,
           ends_with(head, '_id') AND lower(tail) = 'description' AS opens
    FROM trimmed
),
headers AS (SELECT head AS column_name, max(line_no) AS opened FROM cells WHERE opens GROUP BY head)
SELECT column_name, {as_integer("head")} AS code,
       arg_max(if(tail IN ('', '?'), 'Unknown', tail), line_no) AS description
FROM headers JOIN cells AS entry ON entry.line_no > opened
WHERE code IS NOT NULL AND NOT EXISTS (
    FROM cells AS boundary
    WHERE boundary.line_no > opened AND boundary.line_no <= entry.line_no
      AND (boundary.opens OR boundary.line IN ('', ','))
)
GROUP BY ALL
"""


def eligible_stays_sql(stays: str) -> str:
    return f"""
    SELECT *, coalesce(readmitted = '<30', false)::INTEGER AS label FROM ({stays})
    WHERE coalesce(discharge_disposition_id, 0) NOT IN (11, 13, 14, 19, 20, 21) AND gender != 'Unknown/Invalid'
    """


def decoded_stays_sql(stays: str) -> str:
    description = """coalesce((
        SELECT description FROM code_lists WHERE column_name = '#' AND code = #
        AND description NOT IN ('NULL', 'Not Available', 'Not Mapped', 'Unknown/Invalid')
    ), 'Unknown') AS #_desc"""
    return f"""
    WITH code_lists AS MATERIALIZED ({CODE_LISTS})
    SELECT * EXCLUDE (weight)
           REPLACE ({each("coalesce(#, 'Unknown') AS #", ["race", "payer_code", "medical_specialty"])}),
           {each(description, CODE_COLUMNS)},
           (weight IS NOT NULL)::INTEGER AS weight_recorded,
           (coalesce(payer_code, 'Unknown') = 'Unknown')::INTEGER AS payer_unknown,
           (coalesce(medical_specialty, 'Unknown') = 'Unknown')::INTEGER AS specialty_unknown
    FROM ({stays})
    """


UTILISATION_COLUMNS = """
    number_outpatient::BIGINT + number_emergency + number_inpatient AS total_prior_visits,
    num_lab_procedures::BIGINT + num_procedures + num_medications AS service_intensity,
    coalesce(number_inpatient > 0, false)::INTEGER AS prior_inpatient_flag,
    coalesce(number_inpatient >= 2, false)::INTEGER AS high_utilizer,
    coalesce(time_in_hospital > 7, false)::INTEGER AS long_stay,
    coalesce(number_emergency / nullif(total_prior_visits, 0), 0) AS prior_emergency_ratio,
    if(time_in_hospital IS NULL, NULL, num_medications / greatest(time_in_hospital, 1)) AS meds_per_day,
    if(time_in_hospital IS NULL, NULL, num_lab_procedures / greatest(time_in_hospital, 1)) AS labs_per_day,
    if(time_in_hospital IS NULL, NULL, num_procedures / greatest(time_in_hospital, 1)) AS procedures_per_day
"""

MEDICATION_COLUMNS = f"""
    len([drug FOR drug IN [{", ".join(DRUGS)}] IF drug != 'No'])::INTEGER AS num_meds_prescribed,
    len([drug FOR drug IN [{", ".join(DRUGS)}] IF drug IN ('Up', 'Down')])::INTEGER AS num_med_changes,
    (coalesce(a1cresult, 'None') != 'None')::INTEGER AS a1c_tested,
    CASE a1cresult WHEN 'Norm' THEN 1 WHEN '>7' THEN 2 WHEN '>8' THEN 3 ELSE 0 END AS a1c_severity_ord,
    (coalesce(max_glu_serum, 'None') != 'None')::INTEGER AS glucose_tested,
    CASE max_glu_serum WHEN 'Norm' THEN 1 WHEN '>200' THEN 2 WHEN '>300' THEN 3 ELSE 0 END AS glucose_severity_ord
"""

_CHAPTER = f"""if(coalesce(trim(#, {WHITE_SPACE}), '') = '', 'Missing', [
    CASE WHEN floor(v) = 250 THEN 'Diabetes'
         WHEN v BETWEEN 1 AND 139 THEN 'Infectious'
         WHEN v BETWEEN 140 AND 239 THEN 'Neoplasms'
         WHEN v BETWEEN 240 AND 279 THEN 'Endocrine/Metabolic'
         WHEN v BETWEEN 280 AND 289 THEN 'Blood'
         WHEN v BETWEEN 290 AND 319 THEN 'Mental'
         WHEN v BETWEEN 320 AND 389 THEN 'Nervous/Sense'
         WHEN v BETWEEN 390 AND 459 OR floor(v) = 785 THEN 'Circulatory'
         WHEN v BETWEEN 460 AND 519 OR floor(v) = 786 THEN 'Respiratory'
         WHEN v BETWEEN 520 AND 579 OR floor(v) = 787 THEN 'Digestive'
         WHEN v BETWEEN 580 AND 629 OR floor(v) = 788 THEN 'Genitourinary'
         WHEN v BETWEEN 630 AND 679 THEN 'Pregnancy'
         WHEN v BETWEEN 680 AND 709 THEN 'Skin'
         WHEN v BETWEEN 710 AND 739 THEN 'Musculoskeletal'
         WHEN v BETWEEN 800 AND 999 THEN 'Injury'
         ELSE 'Other' END
    FOR v IN [try_cast(regexp_extract(trim(#, {WHITE_SPACE}), '^[0-9]+([.][0-9]+)?$') AS DOUBLE)]
][1]) AS #_group"""

DIAGNOSIS_COLUMNS = f"""
    {each(_CHAPTER, DIAGNOSES)},
    (list_unique([diag_1_group, diag_2_group, diag_3_group, 'Missing']) - 1)::INTEGER AS n_distinct_diag_groups,
    (diag_1_group = 'Diabetes')::INTEGER AS diabetes_is_primary,
    list_contains([diag_1_group, diag_2_group, diag_3_group], 'Circulatory')::INTEGER AS has_circulatory,
    number_diagnoses AS comorbidity_burden
"""

PAYER_GROUP = """
    CASE WHEN payer_code IN ('MC', 'MD', 'CH', 'CM', 'MP', 'OG') THEN 'Government'
         WHEN payer_code IN ('SP', 'FR') THEN 'Self-pay/Charity'
         WHEN payer_code IN ('BC', 'HM', 'CP', 'UN', 'PO', 'WC', 'OT', 'DM', 'SI') THEN 'Commercial'
         WHEN payer_code IS NULL OR payer_code = 'Unknown' THEN 'Unknown/Unrecorded'
         ELSE 'Other' END
"""

CONTEXT_COLUMNS = f"""
    list_position([format('[{{}}-{{}})', low, low + 10) FOR low IN range(0, 100, 10)], age)::DOUBLE * 10 - 5
        AS age_midpoint,
    (admission_type_id_desc = 'Emergency')::INTEGER AS emergency_admission,
    (discharge_disposition_id_desc = 'Discharged to home')::INTEGER AS discharged_home,
    {PAYER_GROUP} AS payer_group
"""


def stay_features_sql(stays: str) -> str:
    derived = ", ".join(
        [UTILISATION_COLUMNS, MEDICATION_COLUMNS, DIAGNOSIS_COLUMNS, CONTEXT_COLUMNS]
    )
    return f"SELECT *, {derived} FROM ({decoded_stays_sql(stays)})"


def with_split(patients: str) -> str:
    return f"""
    SELECT * EXCLUDE (split), coalesce(split, 'train') AS split, holdout_patients.split IS NULL AS trains
    FROM ({patients}) LEFT JOIN holdout_patients USING (patient_nbr)
    """


FIRST_STAYS = f"{eligible_stays_sql(TYPED_STAYS)} QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1"
COHORT = decoded_stays_sql(FIRST_STAYS)
FEATURE_TABLE = f"SELECT encounter_id, patient_nbr, label, {', '.join(FEATURES.names)} FROM ({stay_features_sql(FIRST_STAYS)})"

STAY_FACTS = f"""
SELECT DISTINCT encounter_id, coalesce(readmitted = '<30', false)::INTEGER AS label,
       coalesce(race, 'Unknown') AS race, gender, age AS age_band, {PAYER_GROUP} AS payer_group
FROM ({TYPED_STAYS})
"""
USABLE_SCORES = "SELECT DISTINCT * FROM model_scores WHERE score BETWEEN 0 AND 1"
USABLE_LIVE_SCORES = "SELECT DISTINCT * FROM live_scores WHERE score BETWEEN 0 AND 1 AND scored_at IS NOT NULL"
CASES = f"SELECT * FROM ({USABLE_SCORES}) JOIN ({STAY_FACTS}) USING (encounter_id)"
SERVING_CASES = f"{CASES} WHERE model = 'stacking' AND split = 'test'"

DECISION = "CASE WHEN score BETWEEN 0.4 AND 0.6 THEN 'ESCALATE' WHEN score >= 0.655 THEN 'FLAG' ELSE 'ROUTINE' END"
