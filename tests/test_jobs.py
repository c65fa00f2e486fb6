"""Stored slices: jobs and entry points replace their own slices and use nothing else."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantline.plans import jobs, planning, reporting
from plantline.schemas import TABLES
from plantline.sources.stores import read_slices, replace_slices
from plantline.tables import Tables


def test_publish_matches_campaigns_with_the_days_own_orders(spark, data_dir, tmp_path):
    first, second = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    t = Tables(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "out")
    jobs.publish(t, out, first)
    old = {p: p.stat().st_mtime_ns for p in tmp_path.glob(f"out/*/process_date={first}/**/*.parquet")}
    later = Tables(spark, f"{data_dir}/sf0.001")
    later._loaded["work_orders"] = t.work_orders.filter(F.lit(False))
    rows = {r.table_name: r.rows for r in jobs.publish(later, out, second).collect()}
    assert rows["open_work_orders_published"] == 0 and rows["assigned_campaigns"] > 0
    stored = spark.read.parquet(f"{out}/assigned_campaigns").groupBy("process_date").agg(
        F.count_if(F.col("work_order_assigned") != "0").alias("assigned")).collect()
    assigned = {r.process_date: r.assigned for r in stored}
    assert assigned[first] > 0 and assigned[second] == 0
    assert old and all(p.stat().st_mtime_ns == at for p, at in old.items())


@pytest.mark.parametrize("entry", [
    planning.open_work_orders_at, planning.open_work_orders_published_at, reporting.unified_facts_at,
    reporting.daily_facts_at, reporting.assigned_campaigns_at])
def test_entry_points_store_their_slice_once(spark, data_dir, tmp_path, entry):
    out = str(tmp_path / "out")
    rows = entry(spark, f"{data_dir}/sf0.001", out)
    other = rows.limit(3).withColumn("process_date", F.lit(dt.date(2020, 1, 1)))
    replace_slices(other, out)
    again = entry(spark, f"{data_dir}/sf0.001", out)
    stored = read_slices(spark, out, again.schema)
    assert again.count() > 0
    assert stored.filter("process_date = '2020-01-01'").count() == 3
    assert stored.count() == again.count() + 3


def test_slice_names_are_escaped(spark, tmp_path):
    day, out = dt.date(2026, 7, 1), str(tmp_path / "s")
    schema = "item string, process_date date, run string"
    replace_slices(spark.createDataFrame([("a", day, "x/1"), ("b", day, "x")], schema), out)
    left = replace_slices(spark.createDataFrame([], schema), out, clear=[(day, "x/1")])
    assert left.count() == 0
    assert [r.item for r in read_slices(spark, out, left.schema).collect()] == ["b"]


def test_packline_load_counts_every_run_by_itself(spark, tmp_path):
    """Two runs of 100 hours on one line in one week load it by 100 hours each, not by 200."""
    row = {"machine": "L1", "sku": "1", "starting_date": "2026-06-01", "starting_hour": "00:00:00",
           "ending_date": "2026-06-05", "ending_hour": "04:00:00", "machines_sequences": 1}
    schema = TABLES["schedule_sku"]
    rows = [tuple((row | {"run": run}).get(f.name) for f in schema.fields) for run in ("1", "2")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/schedule_sku.parquet")
    found = reporting.packline_load_by_week_at(spark, str(tmp_path)).collect()
    assert sorted((r.run, r.scheduled_hours, r.over_capacity) for r in found) == [("1", 100.0, False), ("2", 100.0, False)]


def delivered(t, folder):
    """The tables as text extracts and planner files."""
    for name in jobs.ERP_EXTRACTS:
        t.table(name).select([F.col(c).cast("string") for c in TABLES[name].names]).write.json(f"{folder}/{name}")
    for name in jobs.PLANNER_FILES:
        t.table(name).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}")
    return ({name: f"{folder}/{name}" for name in names} for names in (jobs.ERP_EXTRACTS, jobs.PLANNER_FILES))


def test_refresh_from_extracts_equals_refresh_from_tables(spark, data_dir, tmp_path):
    t, now = Tables(spark, f"{data_dir}/odd"), dt.datetime(2026, 6, 1, 6)
    extracts, files = delivered(t, f"{tmp_path}/in")
    found = {r.table_name: r for r in jobs.refresh_from_extracts(spark, extracts, files, f"{tmp_path}/a", now).collect()}
    rows = {r.table_name: r.rows for r in jobs.refresh(t, f"{tmp_path}/b", now.date(), now).collect()}
    assert {name: r.rows for name, r in found.items()} == rows | {f"raw_{name}": t.table(name).count() for name in extracts}
    for name, column in jobs.REFRESH_POUNDS.items():
        pounds = spark.read.parquet(f"{tmp_path}/b/{name}").agg(F.sum(column)).first()[0]
        assert found[name].pounds == pytest.approx(pounds)
    assert found["raw_bom"].pounds is None
    assert [r.refresh_time for r in spark.read.parquet(f"{tmp_path}/a/refresh_log").collect()] == [now]


@pytest.mark.parametrize("table, bad", [("routing", '{"item_number": "1", "base_quantity": "many"}'), ("fg_plan", "1,x,1,1,lb/Unit,heavy")])
def test_refresh_fails_on_a_value_of_another_type(spark, data_dir, tmp_path, table, bad):
    """``measure`` is used by no plan of the refresh, and still must be a number. The bad values are made up."""
    extracts, files = delivered(Tables(spark, f"{data_dir}/sf0.001"), f"{tmp_path}/in")
    header = "" if table in extracts else ",".join(TABLES[table].names) + "\n"
    with open(f"{tmp_path}/in/{table}/part-bad.{'json' if table in extracts else 'csv'}", "w") as file:
        file.write(f"{header}{bad}\n")
    with pytest.raises(Exception, match="cannot cast"):
        jobs.refresh_from_extracts(spark, extracts, files, f"{tmp_path}/out", dt.datetime(2026, 6, 1))
