"""Pure Python reference implementations of the text rules, and synthetic edge-case rows."""

import random
import re
import string

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "row_no",
    "size",
    "length",
    "score",
    "kept",
    "label",
    "block",
    "fingerprint",
    "text_key",
    "spans",
    "host",
    "path",
    "verdict",
    "offset",
    "ids",
    "slot",
    "trains",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "on")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def load_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Two  words\n"),
    (7, "É é İ ΣΑΣ ß K 😀 é ́x a b c d e\x1cf \x00 \x85"),
    (8, "é É İ ΣΑΣ ß K 😀 é ́x a b c d e\x1cf \x00 \x85"),
    (9, "it's 's 12345 <|endoftext|> a<|startoftext|>b #*$%&|<>"),
    (10, generate_text(1, 70_000)),
    (11, "x" * 3_000),
    (12, generate_text(2, 120)),
    (12, generate_text(2, 120)),
    (13, generate_text(3, 90)),
    (13, generate_text(4, 90)),
    (None, generate_text(2, 120)),
    (None, generate_text(5, 60)),
    (None, generate_text(5, 60)),
    (None, None),
    (-(2**63), generate_text(6, 55)),
    (2**63 - 1, generate_text(6, 55).upper().replace("É", "é")),
]
