"""DuckDB SQL for the final output tables of the streaming jobs."""

from stayrisk.plans.inputs_sql import FIRST_STAYS, STAY_FACTS, USABLE_LIVE_SCORES
from stayrisk.plans.serving_sql import ROUTED_DISCHARGES

FINAL_WORKLIST = f"""
SELECT encounter_id, message_id, patient_nbr, score, decision
FROM ({ROUTED_DISCHARGES}) JOIN (SELECT DISTINCT message_id, received_at FROM discharge_feed) USING (message_id)
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC, message_id DESC) = 1
"""

FINAL_COHORT = (
    f"SELECT patient_nbr, encounter_id, gender, age, label FROM ({FIRST_STAYS})"
)

WEEKLY_FLAG_RATES = f"""
SELECT window_start, coalesce(race, 'Unknown') AS race, count(*) AS n, count(*) FILTER (score >= 0.655) AS n_flagged,
       count(*) FILTER (score BETWEEN 0.4 AND 0.6) AS n_escalated, n_flagged / n AS flag_rate
FROM (
    SELECT *, scored_at::DATE - unnest(range(7))::INTEGER AS window_start FROM ({USABLE_LIVE_SCORES})
    WHERE logged_at <= scored_at + INTERVAL 48 HOURS
) LEFT JOIN ({STAY_FACTS}) USING (encounter_id)
GROUP BY 1, 2
"""
