"""DuckDB SQL for the ingestion queries."""

from stayrisk.columns import ENCOUNTER_COLUMNS
from stayrisk.plans.inputs_sql import as_integer, each, typed_columns
from stayrisk.sources.messages import RECORD_FIELDS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'

LOADED_STAYS = f"""
WITH lines AS (
    SELECT file_id, unnest(filled) AS line, generate_subscripts(filled, 1) AS line_no
    FROM (SELECT file_id, [l FOR l IN regexp_split_to_array(csv_text, '\\r?\\n') IF l != ''] AS filled FROM csv_files)
),
parsed AS (
    SELECT file_id, line_no, [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] AS cells
    FROM lines WHERE regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN},)*')
),
records AS (
    SELECT file_id, {", ".join(f"cells[{index}] AS {name}" for index, name in enumerate(ENCOUNTER_COLUMNS, 1))}
    FROM parsed
    WHERE line_no > 1 AND len(cells) = 50
      AND file_id IN (SELECT file_id FROM parsed WHERE line_no = 1 AND cells = {list(ENCOUNTER_COLUMNS)})
)
SELECT file_id, {each(f"{as_integer('#', 'BIGINT')} AS #", ENCOUNTER_COLUMNS[:2])}, {typed_columns(ENCOUNTER_COLUMNS[2:])}
FROM records
"""

ALIGNED_RECORDS = f"""
SELECT message_id, encounter_id, patient_nbr, {typed_columns(RECORD_FIELDS)}
FROM (
    SELECT message_id, encounter_id, patient_nbr, {each("record ->> '$.#' AS #", RECORD_FIELDS)}
    FROM (SELECT DISTINCT *, try_cast(record_json AS JSON) AS record FROM discharge_feed)
    WHERE json_type(record) = 'OBJECT'
)
"""
