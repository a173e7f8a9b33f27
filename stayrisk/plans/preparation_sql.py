"""DuckDB SQL for the preprocessing queries."""

from stayrisk.columns import COUNT_COLUMNS, FEATURES
from stayrisk.plans.inputs_sql import (
    FEATURE_TABLE,
    FIRST_STAYS,
    each,
    unpivot_sql,
    with_split,
)
from stayrisk.plans.preparation import FILLED_WITH_MODE, FILLED_WITH_UNKNOWN

_TRAINING_WINDOW = "FILTER (trains) OVER (PARTITION BY feature)"


def _unpivot_features_sql(
    patients_query: str, columns: tuple[str, ...], sql_type: str
) -> str:
    return unpivot_sql(patients_query, columns, sql_type, keep="encounter_id, trains")


def _clip_and_scale_sql(unpivot_query: str) -> str:
    return f"""
    SELECT *, (clipped - avg(clipped) {_TRAINING_WINDOW}) / coalesce(nullif(stddev_pop(clipped) {_TRAINING_WINDOW}, 0), 1)
        AS scaled
    FROM (
        SELECT *, quantile_cont(value, 0.005) {_TRAINING_WINDOW} AS low, quantile_cont(value, 0.995) {_TRAINING_WINDOW} AS high,
               if(value + low IS NULL, NULL, least(greatest(value, low), high)) AS clipped
        FROM ({unpivot_query})
    )
    """


def _one_hot_names_sql(unpivot_query: str) -> str:
    return f"""
    SELECT encounter_id, trains,
           CASE WHEN frequent THEN feature || '_' || level
                WHEN bool_or(NOT frequent) {_TRAINING_WINDOW} THEN feature || '_infrequent' END AS name
    FROM (
        SELECT *, coalesce(value, 'Unknown') AS level,
               100 * count(*) FILTER (trains) OVER (PARTITION BY feature, level) >= count(*) {_TRAINING_WINDOW} AS frequent
        FROM ({unpivot_query})
    )
    """


MEDIAN_IMPUTED_COUNTS = f"""
SELECT encounter_id, {each("coalesce(#, median(#::DOUBLE) FILTER (trains) OVER ()) AS #", COUNT_COLUMNS)},
       {each("if(bool_or(trains AND p.# IS NULL) OVER (), (p.# IS NULL)::INTEGER, NULL) AS #_missing", COUNT_COLUMNS)}
FROM ({with_split(FIRST_STAYS)}) AS p
"""

_MODE = "(SELECT # FROM patients WHERE trains AND # IS NOT NULL GROUP BY # ORDER BY count(*) DESC, # LIMIT 1)"

MODE_IMPUTED_CATEGORIES = f"""
WITH patients AS MATERIALIZED ({with_split(FIRST_STAYS)})
SELECT encounter_id, {each(f"coalesce(#, {_MODE}) AS #", FILLED_WITH_MODE)},
       {each("coalesce(#, 'Unknown') AS #", FILLED_WITH_UNKNOWN)}
FROM patients
"""

_CLIPPED_AND_SCALED_COLUMNS = "max(clipped) FILTER (feature = '#') AS #_clipped, max(scaled) FILTER (feature = '#') AS #_scaled"

CLIPPED_AND_SCALED_COUNTS = f"""
SELECT encounter_id, {each(_CLIPPED_AND_SCALED_COLUMNS, COUNT_COLUMNS)}
FROM ({_clip_and_scale_sql(_unpivot_features_sql(with_split(FIRST_STAYS), COUNT_COLUMNS, "DOUBLE"))})
GROUP BY encounter_id
"""

ONE_HOT_NAMES = f"""
SELECT encounter_id, coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS encoded_names
FROM ({_one_hot_names_sql(_unpivot_features_sql(with_split(FEATURE_TABLE), FEATURES.nominal, "VARCHAR"))})
GROUP BY encounter_id
"""

_IS_NON_CONSTANT = f"""
    min(value) {_TRAINING_WINDOW} < max(value) {_TRAINING_WINDOW}
    OR count(value) {_TRAINING_WINDOW} NOT IN (0, count(*) {_TRAINING_WINDOW})
"""

TRAINING_MATRIX = f"""
WITH patients AS MATERIALIZED ({with_split(FEATURE_TABLE)}),
numbers AS MATERIALIZED (FROM ({_unpivot_features_sql("FROM patients", FEATURES.numeric, "DOUBLE")}) QUALIFY {_IS_NON_CONSTANT}),
filled AS (
    SELECT encounter_id, trains, feature, coalesce(value, median(value) {_TRAINING_WINDOW}) AS value FROM numbers
    UNION ALL
    SELECT encounter_id, trains, 'missingindicator_' || feature, (value IS NULL)::DOUBLE FROM numbers
    QUALIFY bool_or(value IS NULL) {_TRAINING_WINDOW}
),
levels AS MATERIALIZED (
    {_one_hot_names_sql(f"FROM ({_unpivot_features_sql('FROM patients', FEATURES.nominal, 'VARCHAR')}) QUALIFY {_IS_NON_CONSTANT}")}
),
one_hot AS (
    SELECT encounter_id, list(name) AS own, (SELECT list(DISTINCT name) FROM levels WHERE trains) AS names
    FROM levels GROUP BY encounter_id
),
entries AS (
    SELECT encounter_id, feature, scaled AS value FROM ({_clip_and_scale_sql("FROM filled")})
    UNION ALL
    SELECT encounter_id, feature, value FROM ({_unpivot_features_sql("FROM patients", FEATURES.flags + FEATURES.ordinal, "DOUBLE")})
    QUALIFY {_IS_NON_CONSTANT}
    UNION ALL
    SELECT encounter_id, unnest(names), unnest([list_contains(own, name)::DOUBLE FOR name IN names]) FROM one_hot
)
SELECT encounter_id, split, label, list(value ORDER BY feature) AS features
FROM entries JOIN patients USING (encounter_id) GROUP BY ALL
"""
