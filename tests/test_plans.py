"""Physical plans of the reports: no Cartesian products, no Python, pushed-down scans."""

import contextlib
import io

import pytest
from souk.plans import  sales
from souk.sources.tables import Tables
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_status_filter_reaches_the_scan(spark):
    plan = plan_of(sales.orders_by_status(Tables.read(spark, data_dir("sf0.01"))))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CANCELLED)]" in plan
