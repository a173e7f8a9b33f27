"""Default feature registry, used when a site has not supplied its own."""

# One entry per derived feature: (name, clinical rationale, expected effect on risk).
DEFAULT_REGISTRY = (
    (
        "total_prior_visits",
        "How often the patient needed any hospital care last year.",
        "up",
    ),
    ("prior_inpatient_flag", "The patient was admitted at least once last year.", "up"),
    ("high_utilizer", "The patient keeps being admitted.", "up"),
    (
        "prior_emergency_ratio",
        "Care tends to start in a crisis rather than by appointment.",
        "up",
    ),
    (
        "service_intensity",
        "How much was tested, done and prescribed during the stay.",
        "up",
    ),
    ("meds_per_day", "How heavily the stay was medicated, for its length.", "up"),
    (
        "labs_per_day",
        "How closely the patient was monitored, for the length of the stay.",
        "mixed",
    ),
    (
        "procedures_per_day",
        "How much was done to the patient, for the length of the stay.",
        "mixed",
    ),
    ("num_meds_prescribed", "How many diabetes drugs the patient has to manage.", "up"),
    ("num_med_changes", "Doses were still being adjusted.", "up"),
    (
        "a1c_tested",
        "Long-run blood sugar was checked, which invites a second look at treatment.",
        "down",
    ),
    (
        "a1c_severity_ord",
        "How poorly blood sugar was controlled in recent months.",
        "up",
    ),
    ("glucose_severity_ord", "How high blood sugar rose during the stay.", "up"),
    (
        "n_distinct_diag_groups",
        "How many body systems the main diagnoses involve.",
        "up",
    ),
    ("diabetes_is_primary", "Diabetes itself brought the patient in.", "up"),
    ("has_circulatory", "The heart or vessels are affected.", "up"),
    ("comorbidity_burden", "How many conditions the patient has in all.", "up"),
    ("age_midpoint", "The patient's approximate age.", "up"),
    ("emergency_admission", "The stay was not planned.", "up"),
    ("discharged_home", "The patient was well enough to go home unaided.", "down"),
    ("long_stay", "Recovery took more than seven days.", "up"),
    ("weight_recorded", "Someone took the time to weigh the patient.", "down"),
    (
        "payer_unknown",
        "No insurer is on file, so follow-up care may be out of reach.",
        "up",
    ),
    (
        "specialty_unknown",
        "The record does not say which unit admitted the patient.",
        "mixed",
    ),
)
