import pytest


@pytest.fixture
def texts(spark):
    """Build a table of doc_id and text, with a column whose names could clash with results."""

    def build(rows):
        return spark.createDataFrame([(key, text, "extra") for key, text in rows], "doc_id long, text string, kept string")

    return build


def by_key(frame):
    return {row["doc_id"]: row for row in frame.collect()}
