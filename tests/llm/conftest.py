import pytest


@pytest.fixture()
def docs(spark):
    """Rows made up for the tests, with missing values, ties, repeated rows and extra columns."""
    def made(texts):
        rows = [(i, t, f"s{i % 3}" if i and i % 4 else None, "x") for i, t in texts]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score string")
    return made
