import pytest


@pytest.fixture()
def folder(tmp_path):
    return f"file://{tmp_path}/work"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds small document tables with a clashing extra column."""
    def build(texts, first=0):
        rows = [(first + i, text, "extra") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string")
    return build
