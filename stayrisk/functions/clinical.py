"""Clinical code mappings and the SQL expressions that apply them."""

from stayrisk.functions.numeric import flag
from stayrisk.functions.parsing import UNKNOWN, fill_unknown
from stayrisk.functions.sql import case_when, literal, lookup, is_in

EARLY_READMISSION = "<30"
NOT_ORDERED = "None"
NO_DIAGNOSIS = "Missing"

# ICD-9 chapters as inclusive ranges of the numeric code.
CHAPTER_RANGES = (
    (1, 139, "Infectious"),
    (140, 239, "Neoplasms"),
    (240, 279, "Endocrine/Metabolic"),
    (280, 289, "Blood"),
    (290, 319, "Mental"),
    (320, 389, "Nervous/Sense"),
    (390, 459, "Circulatory"),
    (460, 519, "Respiratory"),
    (520, 579, "Digestive"),
    (580, 629, "Genitourinary"),
    (630, 679, "Pregnancy"),
    (680, 709, "Skin"),
    (710, 739, "Musculoskeletal"),
    (800, 999, "Injury"),
)
# ICD-9 categories, keyed by integer part, that take precedence over the ranges.
CHAPTER_OVERRIDES = {
    250: "Diabetes",
    785: "Circulatory",
    786: "Respiratory",
    787: "Digestive",
    788: "Genitourinary",
}

# Payer codes by type of coverage.
PAYER_GROUPS = {
    "Government": ("MC", "MD", "CH", "CM", "MP", "OG"),
    "Self-pay/Charity": ("SP", "FR"),
    "Commercial": ("BC", "HM", "CP", "UN", "PO", "WC", "OT", "DM", "SI"),
    "Unknown/Unrecorded": (UNKNOWN,),
}

# Ordinal severity of A1c and serum glucose results. A test that was not ordered is encoded as 0.
A1C_SEVERITY = {"Norm": 1, ">7": 2, ">8": 3}
GLUCOSE_SEVERITY = {"Norm": 1, ">200": 2, ">300": 3}

AGE_MIDPOINTS = {f"[{start}-{start + 10})": start + 5.0 for start in range(0, 100, 10)}


def readmission_label(outcome: str) -> str:
    """Return 1 for a readmission within 30 days and 0 otherwise, including for null."""
    return flag(f"{outcome} = {literal(EARLY_READMISSION)}")


def was_tested(result: str) -> str:
    return flag(f"{result} != {literal(NOT_ORDERED)}")


def age_midpoint(age_band: str) -> str:
    return lookup(age_band, AGE_MIDPOINTS)


def per_day(count: str, days: str) -> str:
    """Divide a count by the length of stay, treating a same-day discharge as one day."""
    return f"{count} / IF({days} < 1, 1, {days})"


def payer_group(code: str) -> str:
    branches = [
        (is_in(fill_unknown(code), codes), literal(group))
        for group, codes in PAYER_GROUPS.items()
    ]
    return case_when(branches, "'Other'")


def diagnosis_chapter(
    code_text: str, numeric_code: str, use_integer_part: bool = False
) -> str:
    """Map a diagnosis to its ICD-9 chapter, given its trimmed text and numeric value (null for V, E and invalid codes).

    Ranges apply to the full value, so 459.81 falls between two chapters and maps to 'Other'. With
    ``use_integer_part`` it maps to the chapter of 459.
    """
    value = f"floor({numeric_code})" if use_integer_part else numeric_code
    missing = [(f"coalesce({code_text}, '') = ''", NO_DIAGNOSIS)]
    overrides = [
        (f"floor({numeric_code}) = {code}", chapter)
        for code, chapter in CHAPTER_OVERRIDES.items()
    ]
    ranges = [
        (f"{value} >= {low} AND {value} <= {high}", chapter)
        for low, high, chapter in CHAPTER_RANGES
    ]
    return case_when(
        [
            (condition, literal(chapter))
            for condition, chapter in missing + overrides + ranges
        ],
        "'Other'",
    )
