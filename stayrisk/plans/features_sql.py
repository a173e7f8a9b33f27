"""DuckDB SQL for the feature groups."""

from stayrisk.plans import inputs_sql

UTILISATION_FEATURES = f"SELECT encounter_id, {inputs_sql.UTILISATION_COLUMNS} FROM ({inputs_sql.TYPED_STAYS})"
MEDICATION_FEATURES = f"SELECT encounter_id, {inputs_sql.MEDICATION_COLUMNS} FROM ({inputs_sql.TYPED_STAYS})"
DIAGNOSIS_FEATURES = f"SELECT encounter_id, {inputs_sql.DIAGNOSIS_COLUMNS} FROM ({inputs_sql.TYPED_STAYS})"
CONTEXT_FEATURES = f"SELECT encounter_id, {inputs_sql.CONTEXT_COLUMNS} FROM ({inputs_sql.decoded_stays_sql(inputs_sql.TYPED_STAYS)})"
