import pytest
from corpus_samples import SCHEMA


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a table of documents from their texts; a text may be a pair (id, text)."""

    def make(texts, lang="en", source="web"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in pairs], SCHEMA)

    return make
