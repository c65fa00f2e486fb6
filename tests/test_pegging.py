"""Pegging of extrusion to packing against a walk that uses up supply need by need."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from plantline.plans.pegging import extruder_outage_impact, supply_pegging
from plantline.plans.planning import blend_recipes
from plantline.tables import Tables


def moment(day, hour):
    day = re.split("[ T]", day or "")[0]
    try:
        return dt.datetime.strptime(f"{day} {hour}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def plain_links(t):
    shares = defaultdict(list)
    for r in blend_recipes(t).collect():
        shares[r.finished_good].append((r.component_formula, r.blend_percentage))
    supply, sums, starts = defaultdict(list), defaultdict(float), defaultdict(list)
    for r in t.schedule_bulk.collect():
        if r.prod_att > 0:
            supply[r.run, r.bulk_code].append((moment(r.ending, r.ending_hour), r.src_ord, r.prod_att))
    for r in t.schedule_sku.collect():
        for component, share in shares[r.sku]:
            if share is not None:
                key = (r.run, component, r.machine, r.machines_sequences, r.sku)
                sums[key] += r.demand_attained_pounds * share
                starts[key].append(moment(r.starting_date, r.starting_hour))
    needs = defaultdict(list)
    for key, pounds in sums.items():
        if pounds > 0:
            needs[key[:2]].append((min((s for s in starts[key] if s), default=None), key[2:], pounds))

    def late(row):
        return row[0] is None, row[0] or dt.datetime.min, row[1]

    links = {}
    for line, made in supply.items():
        made = [[*row[:2], Fraction(row[2])] for row in sorted(made, key=late)]
        for start, need, pounds in sorted(needs[line], key=late):
            left = Fraction(pounds)
            while left and made:
                used = min(left, made[0][2])
                if used >= 0.01:
                    hours = (start - made[0][0]).total_seconds() / 3600 if start and made[0][0] else None
                    links[(*line, made[0][1], *need)] = (float(used), hours)
                left -= used
                made[0][2] -= used
                if made[0][2] == 0:
                    made.pop(0)
    return links


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_equal_a_walk_through_the_schedules(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    expected = plain_links(t)
    rows = supply_pegging(t).collect()
    found = {tuple(r)[:6]: (r.pounds, r.hours_ahead) for r in rows}
    assert expected and len(rows) == len(found) and found.keys() == expected.keys()
    for key, (pounds, hours) in expected.items():
        assert found[key] == (pytest.approx(pounds, abs=1e-4), hours if hours is None else pytest.approx(hours))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outages_equal_a_walk_along_each_machine(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    machines, links = defaultdict(list), defaultdict(list)
    for r in t.schedule_bulk.collect():
        machines[r.run, r.machine].append((moment(r.starting, r.starting_hour), r.src_ord, moment(r.ending, r.ending_hour)))
    for key, (pounds, hours) in plain_links(t).items():
        links[key[2]].append((key[3:], pounds, hours))
    expected = {}
    for machine, rows in machines.items():
        delay, before, late, packing, pounds_late, longest = 24.0, None, 0, set(), 0.0, 0.0
        for start, src_ord, end in sorted(r for r in rows if r[0] and r[2] and r[2] >= r[0]):
            if before:
                delay = max(0.0, delay - max(0.0, (start - before).total_seconds() / 3600))
            before = end
            late += delay * 3600 > 0.5
            for row, pounds, hours in links[src_ord] if delay * 3600 > 0.5 else ():
                if hours is not None and (left := delay - max(hours, 0.0)) * 3600 > 0.5:
                    packing.add(row)
                    pounds_late += pounds
                    longest = max(longest, left)
        expected[machine] = (late, len(packing), pounds_late, longest)
    found = {(r.run, r.machine): tuple(r)[2:] for r in extruder_outage_impact(t).collect()}
    assert found.keys() == expected.keys() and any(own[1] for own in expected.values())
    for machine, own in expected.items():
        assert found[machine] == pytest.approx(own, abs=1e-3)
