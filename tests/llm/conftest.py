import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a small documents table from texts; ids count from 0."""

    def build(texts, first=0):
        rows = [(first + i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
