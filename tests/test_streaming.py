"""Streaming jobs equal their batch twins across micro-batches and a restart.

Each input table is split, in table order, into several files. The job first
sees half of them (one file per micro-batch), stops, and is restarted from its
checkpoint after the other files arrive.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from souk.operators import carts, inventory, sellers
from souk.sources.tables import Tables
from souk.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from souk.plans import sales_sql

PARTS = 4


def split_table(root: str, name: str, parts: int = PARTS) -> tuple[str, list[str]]:
    """Write ``name`` as ``parts`` files in table order; return folder and files."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{name}-")
    n = table.num_rows
    files = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return folder, files


def arrive(folder: str, files: list[str], start: int) -> None:
    """Move staged files into the stream folder with increasing times."""
    for i, path in enumerate(files):
        target = os.path.join(folder, os.path.basename(path))
        os.replace(path, target)
        os.utime(target, (1_000_000 + start + i, 1_000_000 + start + i))


def run_in_two_parts(spark, job, name, root):
    folder, files = split_table(root, name)
    out = tempfile.mkdtemp(prefix="stream-out-")
    source = streams.Source(folder, max_files=1, glob="*.parquet")
    static = Tables.read(spark, root)
    arrive(folder, files[: PARTS // 2], 0)
    job(spark, source, static, out)
    arrive(folder, files[PARTS // 2:], PARTS)
    return job(spark, source, static, out)


def _set(df):
    return sorted(tuple(r) for r in df.collect())


ROOT = lambda: data_dir("sf0.01")


ODD = lambda: os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def test_stream_sessions(spark):
    # Per seller, commands reach the stream in seq order (copies aside); the
    # odd tables are shuffled, so only the ordered table applies here.
    got = run_in_two_parts(spark, streams.stream_sessions, "commands", ROOT())
    t = Tables.read(spark, ROOT())
    assert _set(got) == _set(sellers.admit_sessions(t.commands, t.sellers, t.plans))


def test_stream_stock(spark):
    got = run_in_two_parts(spark, streams.stream_stock, "commands", ROOT())
    t = Tables.read(spark, ROOT())
    assert _set(got) == _set(inventory.adjust_stock(t.commands, t.stocks))


def test_stream_cart_changes(spark):
    got = run_in_two_parts(spark, streams.stream_cart_changes, "commands", ROOT())
    t = Tables.read(spark, ROOT())
    folded = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                t.products, t.stocks)
    want = carts.cart_change_outcomes(folded).select("seq", "customer_id", "outcome")
    assert _set(got) == _set(want)


def test_stream_hourly_command_counts(spark):
    got = run_in_two_parts(spark, streams.stream_hourly_command_counts, "commands", ROOT())
    assert_same_rows(got, duck(ROOT()), """
        SELECT date_trunc('hour', ts) AS hour, command, CAST(count(DISTINCT seq) AS BIGINT) AS commands
        FROM commands GROUP BY 1, 2""")


def test_stream_daily_revenue(spark):
    got = run_in_two_parts(spark, streams.stream_daily_revenue, "shopping_carts", ROOT())
    assert_same_rows(got, duck(ROOT()), "WITH" + sales_sql.ORDER_LINES_CTE + """
        SELECT CAST(order_time AS DATE) AS day, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
               CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM order_lines GROUP BY 1""")


def test_stream_refund_watch(spark):
    got = run_in_two_parts(spark, streams.stream_refund_watch, "refunds", ROOT())
    assert_same_rows(got, duck(ROOT()), "WITH" + sales_sql.ORDER_LINES_CTE + """
        SELECT l.category_id, r.reason, CAST(count(DISTINCT r.order_id) AS BIGINT) AS refunded_orders
        FROM refunds r JOIN (SELECT DISTINCT order_id, category_id FROM order_lines) l
          ON l.order_id = r.order_id
        WHERE l.category_id IN (SELECT category_id FROM product_category)
        GROUP BY 1, 2""")


def test_few_state_buckets_hold_many_keys(spark):
    import functools
    t = Tables.read(spark, ROOT())
    stock = run_in_two_parts(spark, functools.partial(streams.stream_stock, buckets=3),
                             "commands", ROOT())
    assert _set(stock) == _set(inventory.adjust_stock(t.commands, t.stocks))
    cart = run_in_two_parts(spark, functools.partial(streams.stream_cart_changes, buckets=3),
                            "commands", ROOT())
    folded = carts.change_carts(t.commands, t.customers, t.shop_orders, t.shopping_carts,
                                t.products, t.stocks)
    assert _set(cart) == _set(carts.cart_change_outcomes(folded).select(
        "seq", "customer_id", "outcome"))
