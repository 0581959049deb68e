"""Catalogue merges, the price refresh and the store jobs equal their reference SQL."""

import os

import pytest

from souk import jobs
from souk.operators import catalog_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


def _root(which):
    if which == "odd":
        return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    return data_dir(which)


CASES = [
    ("upsert_catalog_products", jobs.upsert_catalog_products,
     catalog_sql.UPSERT_CATALOG_PRODUCTS),
    ("insert_checked_products", jobs.insert_checked_products,
     catalog_sql.INSERT_CHECKED_PRODUCTS),
    ("refresh_avg_prices", jobs.refresh_avg_prices, catalog_sql.REFRESH_AVG_PRICES),
    ("category_price_history", jobs.category_price_history, catalog_sql.CATEGORY_PRICE_HISTORY),
    ("price_update_impact", jobs.price_update_impact, catalog_sql.PRICE_UPDATE_IMPACT),
    ("write_store_snapshot", jobs.write_store_snapshot, catalog_sql.WRITE_STORE_SNAPSHOT),
    ("build_catalog_store", jobs.build_catalog_store, catalog_sql.BUILD_CATALOG_STORE),
    ("cascade_delete", jobs.cascade_delete, catalog_sql.CASCADE_DELETE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, which):
    root = _root(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_price_summary_goes_on_from_the_last_run(spark, tmp_path):
    """Uploads that arrive between two runs are added once; a further run changes nothing."""
    root = _root("sf0.01")
    early, location = tmp_path / "early", str(tmp_path / "summary")
    early.mkdir()
    for name in ("products", "product_category"):
        os.symlink(f"{root}/{name}.parquet", early / f"{name}.parquet")
    uploads = spark.read.parquet(f"{root}/catalog_uploads.parquet")
    middle = uploads.approxQuantile("upload_id", [0.5], 0.0)[0]
    uploads.where(uploads.upload_id <= middle).write.parquet(str(early / "catalog_uploads.parquet"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    first = rows(jobs.category_price_history(spark, str(early), location))
    second = rows(jobs.category_price_history(spark, root, location))
    assert 0 < len(first) < len(second) and first == [r for r in second if r[0] <= middle]
    assert_same_rows(jobs.refresh_avg_prices(spark, root, location), duck(root), catalog_sql.REFRESH_AVG_PRICES)
    assert rows(jobs.category_price_history(spark, root, location)) == second
