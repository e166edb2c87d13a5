import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def docs(spark):
    """A table of made-up texts by id."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
