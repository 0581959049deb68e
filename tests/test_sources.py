"""Typed CSV loading and the generic checked insert. All rows are made up for the tests."""

import os
import tempfile
from souk.sources.csv import load_csv, read_csv
from souk.sources.tables import SCHEMAS


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "products.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_load_csv_types_rows_and_rejects_bad_lines(spark):
    path = _write("product_id,name,category_id,weight,price\r\n"
                  "p1,Desk Lamp,3,1.25,19.99\r\n"
                  "p2,Mug,4,,5\r\n"
                  "p3,Broken,x,1.00,2.00\r\n"
                  "p4,NoPrice,4,1.00,\r\n"
                  + "p5," + "n" * 513 + ",4,1.00,3.00")
    rows, rejects = load_csv(spark, "products", path)
    got = sorted(tuple(r) for r in rows.collect())
    assert [g[0] for g in got] == ["p1", "p2"]
    assert rows.schema == SCHEMAS["products"]
    reasons = sorted(tuple(r.reasons) for r in rejects.collect())
    assert reasons == [("name_length",), ("price_null",), ("unparsable",)]


def test_csv_values_survive_and_misfits_are_set_aside(spark):
    path = _write('product_id,name,category_id,weight,price\n'
                  'p1," a, ""b"" \\ \r\nc ",,0.10,-5\n'
                  'p2,"",7,,1234567890.12\n'
                  'p3,,7,,1\n'
                  'p4,"x,\ny",7,,1.234\n'
                  'p5,few,7\n'
                  'p6,many,7,1,1,1\n'
                  'p7,word,seven,1,1\n'
                  'p8,large,7,12345678901.00,1\n')
    rows, misfits = read_csv(spark, "products", path)
    assert [(r.product_id, r.name, r.category_id, r.weight and str(r.weight), str(r.price)) for r in rows.orderBy("product_id").collect()] == [
        ("p1", ' a, "b" \\ \r\nc ', None, "0.10", "-5.00"), ("p2", "", 7, None, "1234567890.12"), ("p3", None, 7, None, "1.00")]
    assert sorted(r.line for r in misfits.collect()) == [
        'p4,"x,\ny",7,,1.234', "p5,few,7", "p6,many,7,1,1,1", "p7,word,seven,1,1", "p8,large,7,12345678901.00,1"]
