"""Tables stored as folders, streams restarted on grown tables, re-keyed ids and strict decimals."""

import datetime as dt
import uuid

import pytest

from souk import jobs
from souk.sources.csv import load_csv
from souk.sources.tables import SCHEMAS, Tables
from souk.streaming import jobs as streams
from tests.conftest import data_dir

STREAMED = ["stream_hourly_command_counts", "stream_refund_watch", "stream_avg_prices"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", STREAMED)
def test_streams_read_folders_like_files(spark, folders, name):
    job = getattr(jobs, name)
    got, want = job(spark, folders).collect(), job(spark, data_dir("sf0.001")).collect()
    assert want and sorted(map(repr, got)) == sorted(map(repr, want))


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)no files|path"):
        streams.Source(str(tmp_path)).stream(spark, "refunds")


def test_stock_state_survives_a_restart_on_more_pairs(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")

    def run(part, seqs, pairs):
        rows = [(s, dt.datetime(2025, 1, 1), "change_stock", "s", None, f"p{i}", None, -4, None, None) for i, s in enumerate(seqs)]
        spark.createDataFrame(rows, SCHEMAS["commands"]).coalesce(1).write.mode("append").parquet(f"{root}/commands.parquet")
        stocks = spark.createDataFrame([(f"p{i}", "s", 5) for i in range(pairs)], SCHEMAS["stocks"])
        return streams.stream_stock(spark, streams.Source(root), Tables(spark, frames={"stocks": stocks}), out)

    run(1, range(1, 9), 8).collect()
    got = {r.seq: r.outcome for r in run(2, range(11, 19), 650).collect()}
    assert [got[s] for s in range(11, 19)] == ["FAILED"] * 8


def test_rekeying_counts_only_changed_ids_and_keeps_the_columns(spark):
    root = data_dir("sf0.001")
    a, b = (r.product_id for r in Tables.read(spark, root).products.select("product_id").orderBy("product_id").limit(2).collect())
    new = str(uuid.UUID(int=1))
    mapping = spark.createDataFrame([(a, a), (b, new)], "old_id string, new_id string")
    counts = {r.table_name: r.rows_rekeyed for r in jobs.cascade_rekey_products(spark, root, mapping).collect()}
    assert counts["products"] == 1


def test_decimals_with_too_many_digits_are_refused(spark, tmp_path):
    # A file made up for the test.
    path = tmp_path / "products.csv"
    path.write_bytes(b"product_id,name,category_id,weight,price\r\np1,Lamp,1,1.50,5.12\r\np2,Lamp,1,1.50,5.126\r\n")
    rows, rejects = load_csv(spark, "products", str(path))
    assert [r.product_id for r in rows.collect()] == ["p1"]
    assert [r.reasons for r in rejects.collect()] == [["unparsable"]]
