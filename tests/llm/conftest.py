import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        rows = [(i, t, "en", "made", None) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
