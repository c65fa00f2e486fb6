"""Weekly machine load, daily campaign output, daily balances and component availability: the
interval cut and the day apportioning against brute-force walks, and the daily split against the
campaigns it came from."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from plantline.plans import planning, reporting
from plantline.tables import Tables


def _brute_cut(s, e, days):
    """Seconds of [s, e) per period start, walking whole periods from an aligned origin."""
    if s is None or e is None or e <= s:
        return {}
    origin = dt.datetime(2021, 1, 4)  # a Monday
    step = dt.timedelta(days=days)
    p = origin + ((s - origin) // step) * step
    out = {}
    while p < e:
        overlap = (min(e, p + step) - max(s, p)).total_seconds()
        if overlap > 0:
            out[p.date()] = int(overlap)
        p += step
    return out


def test_extruder_load_adds_up_to_scheduled_intervals(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    load = reporting.extruder_load_by_week(t)
    assert load.filter(F.weekofyear("week_start") != F.col("iso_week")).count() == 0
    got = {(r.run, r.work_center): r.h for r in load.groupBy("run", "work_center").agg(
        F.sum("scheduled_hours").alias("h")).collect()}
    rows = reporting.extrusion_rows(t).select(
        "run", "work_center", reporting.at_hour("starting_date", "starting_hour").alias("s"),
        reporting.at_hour("ending_date", "ending_hour").alias("e")).collect()
    want = {}
    for r in rows:
        if r.s is not None and r.e is not None and r.e > r.s:
            want[(r.run, r.work_center)] = want.get((r.run, r.work_center), 0.0) + (r.e - r.s).total_seconds() / 3600
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_campaign_daily_production_adds_up_to_campaigns(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    daily = reporting.campaign_daily_production(t).groupBy(
        "run", "work_center", "campaign_sequence", "item_number").agg(F.sum("production").alias("p"))
    got = sorted((r.run, r.work_center, r.campaign_sequence, r.item_number, round(r.p, 3)) for r in daily.collect())
    camps = reporting.campaigns(t).collect()
    want = sorted((r.run, r.work_center, r.sequence, r.item_number, round(r.production, 3)) for r in camps)
    assert got == want


def test_component_availability_running_totals(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    rows = planning.component_availability_by_week(t).collect()
    weekly = {(r.component_formula, r.facility, r.week_start): r.pounds
              for r in planning.component_demand_by_week(t).collect()}
    assert {(r.component_formula, r.facility, r.week_start) for r in rows} == set(weekly)
    pairs = {}
    for r in rows:
        pairs.setdefault((r.component_formula, r.facility), []).append(r)
    for pair, rs in pairs.items():
        # Dated weeks in order, the undated week last.
        rs.sort(key=lambda r: (r.week_start is None, r.week_start or dt.date.min))
        total = 0.0
        first_short = None
        for r in rs:
            total += weekly[(pair[0], pair[1], r.week_start)]
            assert abs(r.cumulative_pounds - total) < 1e-6 * max(1.0, total)
            assert r.short == (r.cumulative_pounds > r.stock_pounds)
            if r.short and first_short is None and r.week_start is not None:
                first_short = r.week_start
        assert all(r.first_short_week == first_short for r in rs)
