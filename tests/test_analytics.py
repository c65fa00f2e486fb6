"""Approximate summaries against exact ones, graph walks against brute force, and the attainment
model's held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from compare import duck_connection
from pyspark.sql import functions as F

from plantline.operators.graph import flow_down, shortest_cycles
from plantline.plans import analytics, planning, reporting
from plantline.plans.reference_sql import APPROX_ITEMS_PER_WEEK_EXACT_SQL
from plantline.tables import Tables


def test_approx_items_per_week_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.category_code, r.week_start): (r.rows, r.items)
           for r in reporting.approx_items_per_week(Tables(spark, root)).collect()}
    exact = {(c, w): (n, i) for c, w, n, i in duck_connection(root).execute(APPROX_ITEMS_PER_WEEK_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, (rows, items) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - items) <= 0.05 * items


def _rank_ok(values, v, q):
    """Whether v is one of the values and its rank is within 1% of (n + 1) of the exact q rank."""
    xs = sorted(values)
    n = len(xs)
    if v not in xs:
        return False
    lo = xs.index(v) + 1
    hi = n - xs[::-1].index(v)
    target = q * n
    tol = 0.01 * (n + 1)
    return lo - tol - 1 <= target <= hi + tol


def test_approx_rate_quantiles_rank_error(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    rates = {}
    attrs = planning.item_attributes(t)
    for r in planning.packing_rates(t, attrs=attrs).unionByName(
            planning.extrusion_rates(t, attrs=attrs).select("code", "pounds_per_hour"), allowMissingColumns=True
    ).select("code", "pounds_per_hour").collect():
        if r.pounds_per_hour is not None:
            rates.setdefault(r.code, []).append(r.pounds_per_hour)
    got = analytics.approx_rate_quantiles(t).collect()
    assert {r.code for r in got} == set(rates)
    for r in got:
        assert r.rates == len(rates[r.code])
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(rates[r.code], v, q)


def test_shortest_cycles_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "c"), ("e", "e"), ("f", "g"), ("g", "h"),
             ("x", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.cycle_length for r in shortest_cycles(df).collect()}
    assert got == {"a": 3, "b": 3, "c": 2, "d": 2, "e": 1}


def test_flow_down_sums_paths_and_stops_at_cycles(spark):
    # F -> I1 (0.5), F -> I2 (0.5), I1 -> R (1.0), I2 -> R (0.5), R -> I1 (1.0) closes a cycle.
    edges = spark.createDataFrame([("F", "I1", 0.5), ("F", "I2", 0.5), ("I1", "R", 1.0), ("I2", "R", 0.5),
                                   ("R", "I1", 1.0)], "parent string, child string, share double")
    start = spark.createDataFrame([("F", 100.0)], "item string, amount double")
    got = {r.item: (r.amount, r.level) for r in flow_down(start, edges).collect()}
    # Paths: F-I1 50, F-I2 50, F-I1-R 50, F-I2-R 25, F-I2-R-I1 25 (F-I1-R-I1 is cut).
    assert got == {"I1": (75.0, 3), "I2": (50.0, 1), "R": (75.0, 2)}


def _brute_shortest_cycles(edges):
    out = {}
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    children = {}
    for a, b in edges:
        children.setdefault(a, set()).add(b)
    for v in nodes:
        seen, frontier, length = set(), {v}, 0
        while frontier and v not in out:
            length += 1
            nxt = set()
            for u in frontier:
                for c in children.get(u, ()):
                    if c == v:
                        out[v] = length
                    elif c not in seen:
                        seen.add(c)
                        nxt.add(c)
            frontier = nxt
    return out


def test_shortest_cycles_on_random_graphs(spark):
    rnd = random.Random(23)
    edges = set()
    # Several small cycles joined by one-way links, plus self-loops and stray edges.
    for k in range(6):
        ring = [f"C{k}_{i}" for i in range(rnd.randrange(1, 5))]
        for a, b in zip(ring, ring[1:] + ring[:1]):
            edges.add((a, b))
        if len(ring) > 2:
            edges.add((ring[0], ring[2]))
        if k:
            edges.add((f"C{k - 1}_0", ring[-1]))
    for _ in range(10):
        edges.add((f"S{rnd.randrange(5)}", f"C{rnd.randrange(6)}_0"))
    edges = sorted(edges)
    got = {r.node: r.cycle_length for r in shortest_cycles(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _brute_shortest_cycles(edges)


def _brute_flow(starts, edges):
    """Amount per item over every simple path from each start (no item twice), deepest level."""
    children = {}
    for p, c, w in edges:
        children.setdefault(p, []).append((c, w))
    out = {}

    def walk(item, amount, path):
        for c, w in children.get(item, []):
            if c in path:
                continue
            a, lvl = out.get(c, (0.0, 0))
            out[c] = (a + amount * w, max(lvl, len(path)))
            walk(c, amount * w, path + [c])

    for item, amount in starts:
        walk(item, amount, [item])
    return out


def test_flow_down_matches_simple_paths_on_random_graphs(spark):
    rnd = random.Random(17)
    nodes = [f"N{i}" for i in range(14)]
    edges = set()
    while len(edges) < 30:
        a, b = rnd.sample(nodes, 2)
        edges.add((a, b))
    # Forward edges give shared components; a few backward ones close cycles.
    weighted = [(a, b, rnd.choice([0.25, 0.5, 1.0])) for a, b in sorted(edges)]
    starts = [("N0", 100.0), ("N3", 40.0), ("N7", 10.0)]
    got = {r.item: (r.amount, r.level) for r in flow_down(
        spark.createDataFrame(starts, "item string, amount double"),
        spark.createDataFrame(weighted, "parent string, child string, share double")).collect()}
    want = _brute_flow(starts, weighted)
    assert got.keys() == want.keys()
    for k, (a, lvl) in want.items():
        assert math.isclose(got[k][0], a, rel_tol=1e-9) and got[k][1] == lvl, k


def test_attainment_model_beats_planned_on_held_out_rows(spark, data_dir):
    scored = analytics.attainment_model(Tables(spark, f"{data_dir}/sf0.01"))
    test = scored.filter((F.col("split") == "test") & F.col("attained").isNotNull())
    stats = test.agg(
        F.avg((F.col("predicted") - F.col("attained")) ** 2).alias("mse_model"),
        F.avg((F.col("planned") - F.col("attained")) ** 2).alias("mse_planned"),
        F.count("*").alias("n"),
    ).first()
    assert stats.n > 100
    assert math.isfinite(stats.mse_model) and stats.mse_model < stats.mse_planned
    assert scored.count() == Tables(spark, f"{data_dir}/sf0.01").schedule_bulk.filter("prod_planned is not null").count()


def test_campaign_size_quantiles_are_near_their_ranks(spark, data_dir):
    sizes = defaultdict(list)
    for r in reporting.campaigns_at(spark, f"{data_dir}/sf0.01").filter("item_number <> '0'").collect():
        sizes[r.item_number].append(r.production)
    found = reporting.approx_campaign_size_quantiles_at(spark, f"{data_dir}/sf0.01").collect()
    assert {r.item_number: r.campaigns for r in found} == {item: len(values) for item, values in sizes.items()}
    for r in found:
        values = sorted(v for v in sizes[r.item_number] if v is not None)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - share * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_attainment_features_are_joined_once(spark, data_dir):
    """Fit and scoring read stored features, so the result's own plan joins and shuffles nothing."""
    plan = analytics.attainment_model(Tables(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
