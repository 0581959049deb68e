"""The filter audit against SQL over the test tables, and on rows made up for the tests."""

import os
from pathlib import Path

import pytest

from souk.llm import filter_audit
from souk.llm.filter_audit import audit_filters, failure_counts
from souk.llm.queries import filter_interactions
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

AUDIT_SQL = Path(filter_audit.__file__).with_suffix(".sql").read_text()
DOCS, LABELS = "doc_id long, text string, lang string, bits string", "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_audit_equals_sql(spark, name):
    assert_same_rows(filter_interactions(spark, data_dir(name)), duck(data_dir(name)), AUDIT_SQL)


def test_failures_of_odd_documents(spark):
    good = " ".join(f"w{i}" for i in range(120))
    rows = [(1, good, "en", "x"), (2, good, "en", "x"), (3, None, None, None), (4, "", None, "x"), (5, "A " * 200_000, "en", "x"),
            (None, good, "en", "x"), (None, good, "en", "x"), (6, good + " $", "en", "x")]
    labels = spark.createDataFrame([(2, 1, 1), (2, 0, 0), (9, 1, 1), (None, 1, 1)], LABELS)
    found = failure_counts(spark.createDataFrame(rows, DOCS), labels)
    assert sorted(map(tuple, found.collect())) == [
        ("", "A", False, False, 1), ("", "AE", False, False, 1), ("en", "", False, False, 3),
        ("en", "BC", False, False, 1), ("en", "D", False, False, 1), ("en", "E", True, True, 1)]


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert audit_filters(none, spark.createDataFrame([], LABELS)).count() == 0
