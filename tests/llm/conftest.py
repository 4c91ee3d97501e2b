"""Fixtures of the library's tests, and the odd documents that every text operator has to take."""

import pytest

from tests.conftest import scratch, spark

__all__ = ["scratch", "spark"]

#: Made up for the tests: nulls, blanks, repeated rows and clashing column names.
ODD_COLUMNS = "doc_id long, text string, source string, score double, size string, id int, _pair int"


@pytest.fixture
def odd_docs(spark):
    long_text = " ".join(f"word{i}" for i in range(20_000))
    rows = [(1, None, None, 1.0, "x", 1, 1), (2, "", "a", 1.0, "x", 1, 1), (3, " \n\t", "a", None, None, None, None),
            (4, long_text, "b", 1.0, "x", 1, 1), (5, "one", "b", 1.0, "x", 1, 1), (5, "one", "b", 1.0, "x", 1, 1),
            (None, "no id here", None, 1.0, "x", 1, 1)]
    return spark.createDataFrame(rows, ODD_COLUMNS)
