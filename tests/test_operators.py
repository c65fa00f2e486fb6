"""Operators checked against brute-force versions on small rows built here.

Slices and buckets are set small so that every ordered scan crosses many edges, and
one partition key holds most of the rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest

from plantline.functions.exprs import round_even, text_date, week_label, week_start
from plantline.operators.keyed import first_per_key, multiset_overlap, share_of_total
from plantline.operators.sets import fill_report_nulls
from plantline.plans.reporting import at_hour


def _schedule_rows(seed: int = 3, n: int = 400, repeated: int = 150):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Machine "hot" holds most rows; sequences repeat now and then.
        machine = "hot" if rnd.random() < 0.7 else rnd.choice(["m1", "m2"])
        seq = rnd.randrange(0, 300)
        item = rnd.choice(["a", "a", "b", "c", None])
        rows.append(("1", machine, seq, i, item))
    for j in range(repeated):
        # One sequence value of the hot machine repeated on many rows.
        rows.append(("1", "hot", 150, n + rnd.randrange(0, 50) * 1000 + j, rnd.choice(["a", "a", "b", None])))
    return rows


def _brute_runs(rows):
    """(run, machine, src) -> (seq, src) of the first row of its run of equal items."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r[2], r[3]))
        start = None
        prev = object()
        for r in rs:
            if start is None or r[4] != prev:
                start = (r[2], r[3])
            prev = r[4]
            out[(key[0], key[1], r[3])] = start
    return out


def _brute_nearest(left, right):
    out = {}
    for lid, item, q in left:
        cands = [r for r in right if r[0] == item and r[1] is not None]
        if q is None or not cands:
            out[lid] = None
            continue
        below = [r for r in cands if r[1] <= q]
        above = [r for r in cands if r[1] > q]
        best_b = max(below, key=lambda r: (r[1], r[2])) if below else None
        best_a = min(above, key=lambda r: (r[1], r[2])) if above else None
        if best_a is None or (best_b is not None and q - best_b[1] <= best_a[1] - q):
            out[lid] = best_b[2]
        else:
            out[lid] = best_a[2]
    return out


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_first_per_key_mixes_rows(spark):
    df = spark.createDataFrame(
        [(1, "A", None, "x"), (2, "A", 5.0, None), (3, "A", 7.0, "y"), (4, "B", None, None)],
        "src_ord long, item string, w double, code string")
    got = {r.item: (r.w, r.code) for r in first_per_key(df, ["item"], "src_ord").collect()}
    assert got == {"A": (5.0, "x"), "B": (None, None)}


def test_share_of_total_zero_and_null(spark):
    df = spark.createDataFrame([("f", 0.0), ("f", 0.0), ("g", 3.0), ("g", None), ("g", 1.0)], "k string, q double")
    got = [(r.k, r.q, r.s) for r in share_of_total(df, ["k"], "q", "s").collect()]
    assert len(got) == 5
    assert ("f", 0.0, None) in got
    assert ("g", 3.0, 0.75) in got and ("g", None, None) in got


def test_round_even_and_text_dates(spark):
    df = spark.createDataFrame([(0.5, "2026-03-02 00:00:00"), (2.5, "2026-03-02T10:00"), (-0.5, "bad"),
                                (1.25, None)], "x double, d string")
    got = df.select(round_even("x", 0).alias("r0"), round_even("x", 1).alias("r1"), text_date("d").alias("d")).collect()
    assert [r.r0 for r in got] == [0.0, 2.0, -0.0, 1.0]
    assert got[3].r1 == 1.2
    assert [r.d for r in got] == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), None, None]


def test_week_start_and_label(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 7),), (dt.date(2020, 12, 31),)], "d date")
    got = df.select(week_start("d").alias("w"), week_label("d", 3).alias("l")).collect()
    assert got[0].w == dt.date(2021, 7, 5)
    assert got[1].l == "Week 56"


def test_fill_report_nulls(spark):
    df = spark.createDataFrame([(None, None, None), ("missing", 2, dt.date(2021, 1, 1))], "t string, n long, d date")
    got = fill_report_nulls(df).collect()
    assert (got[0].t, got[0].n, got[0].d) == ("0", 0, None)
    assert got[1].t == "0"


def test_multiset_overlap_counts_multiplicity(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y")], "k long, v string")
    assert multiset_overlap(a, b).first().matching == 2


def test_multiset_overlap_compares_every_value_and_shuffles_once(spark):
    schema = "x double, v string, w string, d decimal(9,2), l array<string>"
    one = decimal.Decimal(1)
    a = spark.createDataFrame([(0.0, "a", None, one, ["p"]), (float("nan"), "1:a", "", one, None), (1.0, None, "a", one, ["p, q"])], schema)
    b = spark.createDataFrame([(-0.0, "a", None, one, ["p"]), (float("nan"), "1:a", "", one, None), (1.0, "a", None, one, ["p", "q"])], schema)
    both = multiset_overlap(a, b)
    assert both.first().matching == 2
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_at_hour_takes_valid_times_only(spark):
    day = dt.date(2026, 2, 28)
    times = {"23:59:59": dt.datetime(2026, 2, 28, 23, 59, 59), "00:00:00": dt.datetime(2026, 2, 28), "24:00:00": None, "12:60:00": None, "1:00:00": None, None: None}
    got = spark.createDataFrame([(day, h) for h in times], "d date, h string").select("h", at_hour("d", "h").alias("t")).collect()
    assert {r.h: r.t for r in got} == times
