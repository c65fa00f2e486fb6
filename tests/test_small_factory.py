"""A small factory worked by hand: every expected value below was derived from the planning rules
on paper, not from running the code. Item and order numbers are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from plantline.plans import planning as plan
from plantline.plans import reporting as rep
from plantline.schemas import TABLES
from plantline.tables import Tables

DUE = dt.datetime(2021, 7, 7)


def _write(spark, root, name, rows, cols):
    schema = TABLES[name]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in schema.fields))
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def factory(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("factory"))
    im = ["src_ord", "item_number", "category_code", "default_facility", "item_weight", "bag_weight"]
    _write(spark, root, "item_master", [
        (1, "F1", "FG", "20001", 40.0, 40.0), (2, "F2", "FG", "20006", 20.0, 20.0), (3, "F3", "FG", "20001", 10.0, 10.0),
        (4, "I1", "INT", "20001", 1.0, 1.0), (5, "I2", "INT", "20001", 1.0, 1.0), (6, "I3", "INT", "20001", 1.0, 1.0),
        (7, "R1", "RM", "20001", 1.0, 1.0)], im)
    _write(spark, root, "bom", [
        (1, "F1", "20005", "40", "I3", 5.0),  # not the default facility
        (2, "F1", "20001", "20", "I1", 30.0),
        (3, "F1", "20001", "20", "I2", 10.0),
        (4, "F1", "20001", "20", "R1", 1.0),  # not an intermediate
        (5, "F1", "20001", "99", "I3", 7.0),  # wrong code
        (6, "F2", "20005", "40", "I1", 1.0),  # no lines at F2's default facility: first line's wins
        (7, "F2", "20005", "40", "I3", 1.0),
        (8, "F2", "20001", "20", "I2", 9.0)],
        ["src_ord", "item_number", "facility", "bom_code", "component_item_number", "quantity"])
    _write(spark, root, "work_centers", [
        ("PK1", "PL-1", "PLANT A1", "PACK", "False", "20001"), ("PK2", "PL-2", "PC10", "PACK", "True", "20005"),
        ("EX1", "EX-1", "PLANT A1", "EXTR", "False", "20001")],
        ["work_center", "model_work_center", "model_plant", "area", "isolate", "facility"])
    rc = ["item_number", "facility", "bom_code", "work_center", "use_status", "operation_number", "operation_uom",
          "base_quantity", "operation_time", "operation_time_units"]
    _write(spark, root, "routing", [
        ("F1", "20001", "20", "PK1", "2", "10", "EA", 300.0, 2.0, "1"),
        ("I1", "20001", "20", "EX1", "2", "10", "EA", 9000.0, 1.0, "1"),
        ("I2", "20001", "20", "EX1", "2", "10", "EA", 6000.0, 1.0, "2")], rc)
    wc = ["work_order_number", "item_number", "work_center", "facility", "operation", "planned_qty", "completed_qty",
          "order_status", "planned_start", "planned_end"]
    start = dt.datetime(2021, 6, 1)
    _write(spark, root, "work_orders", [
        ("WO1", "F1", "PK1", "20001", "10", 100.0, 25.0, "1", start, DUE),
        ("WO2", "F2", "PK1", "20001", "10", 50.0, 0.0, "1", start, DUE),
        ("WO3", "F3", "PK1", "20001", "10", 10.0, 0.0, "1", start, DUE),
        ("WO4", "F1", "PK2", "20005", "10", 10.0, 0.0, "1", start, DUE),
        ("WO5", "F1", "PK1", "20001", "10", 5.0, 9.0, "1", start, DUE),
        ("WO6", "I1", "EX1", "20001", "20", 1000.0, 0.0, "1", start, DUE),
        ("WO7", "I1", "EX1", "20001", "20", 1100.0, 0.0, "1", start, DUE)], wc)
    _write(spark, root, "inventory", [
        ("I1", "20001", "A", 500.0), ("I2", "20001", "A", 100.0), ("I2", "20001", "Q", 999.0), ("I3", "20005", "A", 70.0)],
        ["item_number", "facility", "item_status", "stock_quantity"])
    _write(spark, root, "item_facility", [(1, "I1", "20001", "1", "2"), (2, "I2", "20001", "1", "1")],
           ["src_ord", "item_number", "item_facility", "item_status", "buyable"])
    _write(spark, root, "bulk_codes", [], ["id"])
    _write(spark, root, "fg_plan", [], ["item_number"])
    sb = ["src_ord", "run", "machine", "machine_code", "facility", "facility_code", "extruder_sequence", "bulk_code",
          "starting", "starting_hour", "ending", "ending_hour", "prod_att", "prod_planned", "hours"]
    _write(spark, root, "schedule_bulk", [
        (1, "1", "EX-1", "EX1", "PLANT A1", "20001", 1, "I1", "2021-07-01", "20:00:00", "2021-07-01", "22:00:00", 500.9, 500.0, 2.0),
        (2, "1", "EX-1", "EX1", "PLANT A1", "20001", 2, "I1", "2021-07-01", "22:00:00", "2021-07-03", "01:30:00", 550.0, 550.0, 27.5),
        (3, "1", "EX-1", "EX1", "PLANT A1", "20001", 9, "I2", "2021-07-03", "02:00:00", "2021-07-04", "00:00:00", 300.0, 300.0, 22.0),
        (4, "1", "EX-1", "EX1", "PLANT A1", "20001", 10, "I1", "2021-07-04", "01:00:00", "2021-07-04", "03:00:00", 2000.0, 2000.0, 2.0)],
        sb)
    _write(spark, root, "schedule_sku", [], ["run"])
    _write(spark, root, "unpacked_backlog", [], ["finished_good"])
    return Tables(spark, root)


def test_recipes(factory):
    got = {(r.finished_good, r.component_formula): r.blend_percentage for r in plan.blend_recipes(factory).collect()}
    assert got == {("F1", "I1"): 0.75, ("F1", "I2"): 0.25, ("F2", "I1"): 0.5, ("F2", "I3"): 0.5}


def test_rates(factory):
    packing = [(r.finished_good, r.plant, r.pounds_per_hour) for r in plan.packing_rates(factory).collect()]
    assert packing == [("F1", "PLANT A1", 6000.0)]
    extrusion = {r.component_formula: r.pounds_per_hour for r in plan.extrusion_rates(factory).collect()}
    assert extrusion == {"I1": 9000.0, "I2": 4000.0}


def test_demand_checks(factory):
    acc = plan.accepted_demand(factory).collect()
    assert [(r.work_order, r.demand_pounds) for r in acc] == [("WO1", 3000.0)]
    assert acc[0].raw_material_date == dt.datetime(2021, 6, 22)
    rej = {(r.work_order, r.item_number_int): (r.cause, r.rejected_pounds) for r in plan.rejected_demand(factory).collect()}
    assert rej == {
        ("WO3", "0"): (plan.CAUSE_NOT_IN_BREAKOUT, 100.0),
        ("WO2", "I1"): (plan.CAUSE_NO_EXTRUSION_RATE, 500.0),
        ("WO2", "I3"): (plan.CAUSE_NO_EXTRUSION_RATE, 500.0),
        ("WO4", "I1"): (plan.CAUSE_NO_PACKING_RATE, 300.0),
        ("WO4", "I2"): (plan.CAUSE_NO_PACKING_RATE, 100.0),
    }


def test_bulk_inventory(factory):
    got = {(r.component_formula, r.facility): r.quantity for r in plan.bulk_inventory(factory).collect()}
    assert got == {("I1", "20001"): 2250.0, ("I2", "20001"): 100.0, ("I3", "20005"): 70.0}


def test_open_orders(factory):
    got = {r.work_order_number: r.demand for r in plan.open_work_orders(factory).collect()}
    assert got == {"WO1": 3000.0, "WO2": 1000.0, "WO3": 100.0, "WO4": 400.0, "WO6": 1000.0, "WO7": 1100.0}


def test_weekly_demand(factory):
    got = [(r.week_start, r.demand_pounds) for r in plan.weekly_demand(factory).collect()]
    assert got == [(dt.date(2021, 7, 5), 3000.0)]


def test_daily_pieces(factory):
    d = rep.daily_facts(factory).filter("category_code = 'INT'").collect()
    by_seq = {}
    for r in d:
        by_seq.setdefault(r.sequence, []).append((r.starting_date, r.hours, r.production))
    assert sorted(by_seq[2]) == [(dt.date(2021, 7, 1), 2.0, 550), (dt.date(2021, 7, 2), 24.0, 550),
                                 (dt.date(2021, 7, 3), 1.5, 550)]
    assert sorted(by_seq[9]) == [(dt.date(2021, 7, 3), 22.0, 300), (dt.date(2021, 7, 4), 0.0, 300)]
    inv = rep.daily_facts(factory).filter("category_code = 'Inventory'").collect()
    assert len(inv) == 3 and all(r.hours == 0.0 for r in inv)


def test_campaigns_and_assignment(factory):
    camps = sorted((r.sequence, r.item_number, r.production, r.hours) for r in rep.campaigns(factory).collect())
    assert camps == [(1, "I1", 1050.0, 29.5), (9, "I2", 300.0, 22.0), (10, "I1", 2000.0, 2.0)]
    got = {r.sequence: (r.work_order_assigned, r.demand, r.close_distant) for r in rep.assigned_campaigns(factory).collect()}
    assert got == {1: ("WO6", 1000, "Close"), 9: ("0", 0, "Distant"), 10: ("WO7", 1100, "Distant")}
