import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts, numbered from 0, with columns whose names the operators use themselves."""

    def build(texts):
        rows = [(k, t, "x", k, "rest") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, block string, n long, rest string")

    return build
