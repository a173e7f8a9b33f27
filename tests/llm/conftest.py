import pytest
from pyspark.sql import functions as F

from stayrisk.llm.queries import TOKENIZER
from stayrisk.llm.tokens import get_tokenizer_path
from tests.llm.support import CLASHING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(frame):
    """``documents(rows)`` builds a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns."""

    def build(rows):
        padded_rows = [
            (doc_id, text, None, source[0] if source else None, None)
            for doc_id, text, *source in rows
        ]
        return frame(DOCUMENTS_SCHEMA, padded_rows).withColumns(
            dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
        )

    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(TOKENIZER)
