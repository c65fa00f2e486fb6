"""Readers and stores: exact round trips, strict casts, slice replacement."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from plantline.operators.keyed import multiset_overlap
from plantline.schemas import MissingColumnError
from plantline.sources.endpoints import parse_array, read_endpoint_tables
from plantline.sources.files import read_csv_table, read_json_table
from plantline.sources.stores import (
    export_tables,
    latest_refresh,
    append_refresh_log,
    export_planning_tables_at,
    read_slices,
    refresh_log_at,
    refresh_log_entry,
    replace_slices,
    replace_table,
    read_table_at,
)

SLICE_SCHEMA = "code string, seq bigint, process_date date, run string"


def _slice_rows(spark, rows, day):
    return spark.createDataFrame([(c, s, day, r) for c, s, r in rows], SLICE_SCHEMA)


def test_replace_slices_keeps_other_slices(spark, tmp_path):
    path = str(tmp_path / "report")
    d1, d2 = dt.date(2021, 7, 1), dt.date(2021, 7, 2)
    replace_slices(_slice_rows(spark, [("a", 1, "1"), ("a", 2, "1"), ("a", 2, "1")], d1), path, clear=[(d1, "1")])
    replace_slices(_slice_rows(spark, [("b", 1, "2")], d1), path, clear=[(d1, "2")])
    replace_slices(_slice_rows(spark, [("c", 4, "1")], d1), path, clear=[(d1, "1")])
    replace_slices(_slice_rows(spark, [("x", 9, "1")], d2), path, clear=[(d2, "1")])
    replace_slices(spark.createDataFrame([], SLICE_SCHEMA), path, clear=[(d2, "1")])
    schema = spark.createDataFrame([], SLICE_SCHEMA).schema
    got = sorted(tuple(r) for r in read_slices(spark, path, schema).collect())
    assert got == [("b", 1, d1, "2"), ("c", 4, d1, "1")]
    # Publishing the same result twice equals publishing it once.
    replace_slices(_slice_rows(spark, [("c", 4, "1")], d1), path, clear=[(d1, "1")])
    assert sorted(tuple(r) for r in read_slices(spark, path, schema).collect()) == got


def test_replace_table_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1, "q"), (1, "q")], "k long, s string"), path)
    new = spark.createDataFrame([(2, "a"), (2, "a"), (3, None)], "k long, s string")
    replace_table(new, path)
    replace_table(new, path)
    back = read_table_at(spark, path)
    assert back.count() == 3 and multiset_overlap(back, new).first().matching == 3


def test_json_extract_null_spellings_and_strict_casts(spark, tmp_path):
    path = tmp_path / "inventory.json"
    lines = [
        {"item_number": "I1", "facility": "20001", "item_status": "A", "stock_quantity": "12.5"},
        {"item_number": "I2", "facility": "20001", "item_status": "A", "stock_quantity": "nan"},
        {"item_number": "I3", "facility": "20001", "item_status": "None"},
        {"item_number": "I4", "facility": "", "item_status": "A", "stock_quantity": "1e3"},
    ]
    path.write_text("\n".join(json.dumps(x) for x in lines))
    got = {r.item_number: (r.facility, r.item_status, r.stock_quantity)
           for r in read_json_table(spark, str(path), "inventory").collect()}
    assert got == {"I1": ("20001", "A", 12.5), "I2": ("20001", "A", None), "I3": ("20001", None, None),
                   "I4": (None, "A", 1000.0)}
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps({"item_number": "I9", "facility": "1", "item_status": "A", "stock_quantity": "12kg"}))
    with pytest.raises(Exception, match="stock_quantity"):
        read_json_table(spark, str(bad), "inventory").collect()


def test_csv_planner_file_keeps_spaces_and_requires_columns(spark, tmp_path):
    good = tmp_path / "codes"
    good.mkdir()
    (good / "part-0.csv").write_text('id,type\nL1, kibble-round-S \nL2,"a,b"\nL3,\n')
    got = {r.id: r.type for r in read_csv_table(spark, str(good), "bulk_codes").collect()}
    assert got == {"L1": " kibble-round-S ", "L2": "a,b", "L3": None}
    bad = tmp_path / "codes_bad"
    bad.mkdir()
    (bad / "part-0.csv").write_text("id,kind\nL1,x\n")
    with pytest.raises(MissingColumnError):
        read_csv_table(spark, str(bad), "bulk_codes")


def test_endpoints_number_records_and_report_bad_urls(spark, tmp_path):
    # Made-up extract records for the test.
    arr = [{"item_number": "I1", "facility": "20001", "bom_code": "20", "component_item_number": "C1",
            "quantity": "2.5"},
           {"item_number": "I1", "facility": "20001", "bom_code": "20", "component_item_number": "C2",
            "quantity": None}]
    f = tmp_path / "bom.json"
    f.write_text(json.dumps(arr))
    got = read_endpoint_tables(spark, {"bom": f"file://{f}"}, staging=str(tmp_path / "stage"))["bom"]
    rows = sorted((r.src_ord, r.component_item_number, r.quantity) for r in got.collect())
    assert rows == [(0, "C1", 2.5), (1, "C2", None)]
    broken = tmp_path / "broken.json"
    broken.write_text("[{\"item_number\": ")
    url = f"file://{broken}"
    with pytest.raises(Exception, match="broken.json"):
        read_endpoint_tables(spark, {"bom": url}, staging=str(tmp_path / "stage2"))["bom"].collect()


def test_export_round_trip_parquet_and_csv(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0 / 3.0, 1), ("a", 1.0 / 3.0, 1), (" b ", None, 2)],
                               "name string, share double, n bigint")
    for fmt in ("parquet", "csv"):
        got = export_tables({"t": df}, str(tmp_path / fmt), fmt).collect()
        assert [(r.table_name, r.rows_written, r.rows_matching) for r in got] == [("t", 3, 3)]


def test_refresh_log_latest_entry(spark, tmp_path):
    log = str(tmp_path / "log")
    acc = spark.createDataFrame([(1234567.125,), (0.375,)], "demand_pounds double")
    append_refresh_log(refresh_log_entry(acc, dt.datetime(2021, 7, 17, 8, 0)), log)
    append_refresh_log(refresh_log_entry(acc.filter(F.lit(False)), dt.datetime(2021, 7, 16, 8, 0)), log)
    r = latest_refresh(spark, log).collect()
    assert len(r) == 1
    assert (r[0].refresh_time, r[0].total_demand, r[0].total_text) == (dt.datetime(2021, 7, 17, 8, 0), 1234567.5, "1,234,567.50")


def test_csv_keeps_texts_that_look_like_nulls(spark, tmp_path):
    path = tmp_path / "bulk.csv"
    path.write_text("id,type\nnan,None\n1,\n")
    assert sorted(read_csv_table(spark, str(path), "bulk_codes").collect()) == [("1", None), ("nan", "None")]


def test_endpoint_tables_without_an_order_get_one(spark, tmp_path):
    # Made-up extract records for the test.
    path = tmp_path / "inventory.json"
    path.write_text(json.dumps([{"item_number": f"I{i}", "stock_quantity": "1"} for i in range(3)]))
    got = read_endpoint_tables(spark, {"inventory": f"file://{path}"}, staging=str(tmp_path / "stage"))["inventory"]
    assert sorted((r.src_ord, r.item_number) for r in got.collect()) == [(0, "I0"), (1, "I1"), (2, "I2")]


def test_refresh_log_entry_point_uses_the_given_time(spark, data_dir, tmp_path):
    root, log = f"{data_dir}/sf0.001", str(tmp_path / "log")
    when = dt.datetime(2026, 5, 4, 3, 2)
    first = refresh_log_at(spark, root, when, log).collect()
    earlier = refresh_log_at(spark, root, dt.datetime(2026, 5, 1), log).collect()
    assert first == earlier and first[0].refresh_time == when and first[0].total_demand > 0


def test_exported_tables_equal_the_computed_ones(spark, data_dir, tmp_path):
    rows = export_planning_tables_at(spark, f"{data_dir}/sf0.001", str(tmp_path / "x"), "csv").collect()
    assert len(rows) == 3 and all(r.rows_written == r.rows_matching > 0 for r in rows)


def test_slices_without_a_run_are_replaced_and_returned(spark, tmp_path):
    day, path = dt.date(2026, 5, 1), str(tmp_path / "slices")
    for amount in (1, 2):
        stored = replace_slices(_slice_rows(spark, [("a", amount, None), ("b", amount, "1")], day), path)
        assert sorted(r[1] for r in stored.collect()) == [amount, amount]
    left = replace_slices(_slice_rows(spark, [("b", 3, "1")], day), path, clear=[(day, None)])
    assert [r[1] for r in left.collect()] == [3] and read_slices(spark, path, left.schema).count() == 1


@pytest.mark.parametrize("size", [1, 3, 7, 10_000])
def test_arrays_are_parsed_as_they_arrive(size):
    records = [{"a": 'é, ]} \\" }', "b": [1, {"c": None}]}, {}, {"n": -1.5e3}, {"a": "x" * 50}]
    for body in (json.dumps(records), json.dumps(records, ensure_ascii=False, indent=1) + "\n ", "[]", " [ ] "):
        data = body.encode()
        chunks = [data[i:i + size] for i in range(0, len(data), size)]
        assert list(parse_array(chunks)) == json.loads(body)
    for bad in ("", "{}", "[{}", "[{},", "[{}{}]", "[{},]", "[,{}]", "[{}] x", "[{'a': 1}]", '[{"a"'):
        with pytest.raises(ValueError):
            list(parse_array([bad[i:i + size].encode() for i in range(0, len(bad), size)]))
    endless = itertools.chain([b"["], itertools.repeat(b'{"a": 1}, '))
    assert len(list(itertools.islice(parse_array(endless), 1000))) == 1000, "records come before the array ends"


def test_fetched_tables_are_stored_as_they_come(spark, tmp_path):
    # Made-up extract records for the test.
    urls = {}
    for name, n in (("inventory", 4), ("bom", 7)):
        (tmp_path / f"{name}.json").write_text(json.dumps([{"item_number": f"{name}{i}"} for i in range(n)]))
        urls[name] = f"file://{tmp_path}/{name}.json"
    got = read_endpoint_tables(spark, urls, staging=str(tmp_path / "stage"))
    assert {name: df.filter(F.col("item_number").startswith(name)).count() for name, df in got.items()} == {"inventory": 4, "bom": 7}
    assert len(list((tmp_path / "stage").glob("*.parquet"))) == 2  # one file a fetch, not sorted into folders


def test_slices_have_few_files_however_many_tasks_write(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 16).selectExpr("id", "date'2026-06-01' as process_date", "cast(id % 40 as string) as run")
    back = replace_slices(rows, str(tmp_path / "t"))
    assert back.count() == 2000 and back.select("run").distinct().count() == 40
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 40
