import pytest

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    """Turns {doc_id: text} or [(doc_id, text, lang, source)] into a documents table."""

    def build(rows):
        rows = [(k, t, "en", "s") for k, t in rows.items()] if isinstance(rows, dict) else rows
        return spark.createDataFrame(rows, DOCUMENT)

    return build
