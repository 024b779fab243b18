import os

import pytest

# Rows that every text operator must survive; all of them are made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "word", "ß Ünïcode Σ", "a" * 5000, "x y " * 3000, "\x00\x1c tab\tand\r\nbreaks"]


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a table of documents from texts, or from (doc_id, text) pairs, with columns whose names could clash."""
    def build(texts):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
        return spark.createDataFrame([(i, t, "s", 7) for i, t in rows], "doc_id long, text string, anchor string, n long")
    return build


@pytest.fixture(scope="session")
def tokenizer():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()
    return read
