import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs, with columns whose names the operators use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows],
                                     "doc_id long, text string, id string, n_shingles int, words string")
    return build
