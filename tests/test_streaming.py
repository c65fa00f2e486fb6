"""Streams end equal to the batch result, across a stop and restart from the checkpoint."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantline.plans import planning as plan
from plantline.plans import reporting as rep
from plantline.schemas import TABLES
from plantline.streaming import incremental as inc
from plantline.tables import Tables

SCHEDULE_COLS = ["src_ord", "run", "machine", "machine_code", "facility", "facility_code", "bulk_code",
                 "extruder_sequence", "starting", "starting_hour", "ending", "ending_hour", "prod_planned", "prod_att",
                 "hours", "work_order", "purchase_order"]


def _schedule(spark, rows):
    schema = TABLES["schedule_bulk"]
    full = [tuple(dict(zip(SCHEDULE_COLS, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _run_in_two_parts(spark, tmp_path, first, second, start):
    return _run_in_parts(spark, tmp_path, [first, second], start)


def _run_in_parts(spark, tmp_path, parts, start):
    src, ckpt, out = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(part.schema).option("maxFilesPerTrigger", 1).parquet(src)
        start(stream, out, ckpt).awaitTermination()
    return out


def test_campaign_stream_revises_on_late_rows(spark, tmp_path):
    base = ("1", "EX-1", "EX1", "PLANT A1", "20001")

    def row(src, item, seq, hour):
        return (src, *base, item, seq, "2021-07-01", f"{hour:02d}:00:00", "2021-07-01", f"{hour + 1:02d}:00:00",
                100.0, 90.0, 1.0, "missing", "P1")

    first = [row(1, "A", 10, 1), row(2, "A", 30, 3), row(3, "B", 40, 4)]
    # Arrives late: sequence 20 lands inside campaign A and splits it; 35 (A) joins the A at 30.
    second = [row(4, "C", 20, 2), row(5, "B", 50, 5), row(6, "A", 35, 6)]
    out = _run_in_two_parts(spark, tmp_path, _schedule(spark, first), _schedule(spark, second),
                            lambda s, o, c: inc.start_campaigns(s, o, c))
    got = sorted((r.sequence, r.item_number, r.production) for r in inc.read_campaigns(spark, out).collect())
    whole = rep.campaigns_from_rows(rep.clean_extrusion(_schedule(spark, first + second), keep_src_ord=True), None)
    expected = sorted((r.sequence, r.item_number, r.production) for r in whole.collect())
    assert got == expected == [(10, "A", 90.0), (20, "C", 90.0), (30, "A", 180.0), (40, "B", 180.0)]


def test_campaign_stream_over_many_batches_equals_batch(spark, tmp_path):
    # Two machines; most rows arrive in sequence order, a few arrive late into earlier stretches,
    # so later batches relabel only a tail of each schedule and keep the campaigns before it.
    rnd = random.Random(31)
    rows = []
    for m in ("EX-1", "EX-2"):
        for k in range(60):
            item = rnd.choice(["A", "A", "B", "C"])
            rows.append([len(rows) + 1, "1", m, m, "PLANT A1", "20001", item, 10 * k, "2021-07-01",
                         f"{k % 24:02d}:00:00", "2021-07-01", f"{k % 24:02d}:30:00", 100.0, float(k), 1.0,
                         "missing", "P1"])
    late = [r for r in rows if rnd.random() < 0.1]
    on_time = [r for r in rows if r not in late]
    parts = [on_time[j * len(on_time) // 4:(j + 1) * len(on_time) // 4] for j in range(4)]
    parts[2] = parts[2] + late[: len(late) // 2]
    parts[3] = parts[3] + late[len(late) // 2:]
    out = _run_in_parts(spark, tmp_path, [_schedule(spark, p) for p in parts],
                        lambda s, o, c: inc.start_campaigns(s, o, c))
    got = sorted(tuple(r) for r in inc.read_campaigns(spark, out).collect())
    whole = rep.campaigns_from_rows(rep.clean_extrusion(_schedule(spark, rows), keep_src_ord=True), None)
    expected = sorted(tuple(r) for r in whole.select(*inc.CAMPAIGN_STREAM_COLS).collect())
    assert got == expected


def test_daily_hours_stream_equals_batch(spark, tmp_path, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    s = t.schedule_bulk
    first, second = s.filter(F.col("src_ord") % 2 == 0), s.filter(F.col("src_ord") % 2 == 1)
    out = _run_in_two_parts(spark, tmp_path, first, second,
                            lambda st, o, c: inc.start_upsert(inc.daily_hours_updates(st), inc.DAILY_HOURS_KEYS, o, c))
    got = {(r.run, r.work_center, r.starting_date): (round(r.hours, 6), r.pieces)
           for r in inc.read_daily_hours(spark, out).collect()}
    batch = {(r.run, r.work_center, r.starting_date): (round(r.hours, 6), r.pieces)
             for r in inc.daily_hours_updates(s).collect()}
    assert got == batch and len(got) > 0


def test_open_demand_stream_counts_repeats(spark, tmp_path, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    o = t.work_orders
    attrs = plan.item_attributes(t)
    out = _run_in_two_parts(spark, tmp_path, o, o.limit(50),
                            lambda st, ot, c: inc.start_upsert(inc.open_demand_updates(st, attrs), inc.OPEN_DEMAND_KEYS, ot, c))
    got = {(r.item_number, r.category_code): (r.orders, round(r.demand, 6)) for r in inc.read_open_demand(spark, out).collect()}
    both = o.unionByName(o.limit(50))
    batch = {(r.item_number, r.category_code): (r.orders, round(r.demand, 6))
             for r in inc.open_demand_updates(both, attrs).collect()}
    assert got == batch


def test_sink_keeps_current_rows_in_a_fixed_number_of_folders(spark, tmp_path):
    """Batches, one of them replayed and one after a write that stopped half way, against a dictionary."""
    rnd, path, schema = random.Random(3), str(tmp_path / "t"), "k string, day int, total long"
    sink, expected = inc.KeyedUpsertSink(path, ["k", "day"], buckets=4), {}
    assert inc.read_latest(spark, path, schema).collect() == []
    for batch_id in range(6):
        rows = {(rnd.choice(["a", "b", None]), rnd.randrange(6)): rnd.randrange(100) for _ in range(0 if batch_id == 2 else 5)}
        batch = spark.createDataFrame([(*key, total) for key, total in rows.items()], schema)
        if batch_id == 4:
            sink(batch.withColumn("total", F.col("total") - 1000).limit(2), batch_id)
        for _ in range(2 if batch_id in (1, 5) else 1):
            sink(batch, batch_id)
        expected |= rows
        found = inc.read_latest(spark, path, schema).collect()
        assert len(found) == len(expected) and {(r.k, r.day): r.total for r in found} == expected
    assert len(list((tmp_path / "t").glob("_slot=*/_bucket=*"))) <= 8


def test_campaign_folders_do_not_grow_with_schedules(spark, tmp_path):
    """Many schedules, a late row and a batch that comes twice."""
    rows = [(k, "1", f"EX-{k % 80}", "EX", "PLANT A1", "20001", "AB"[k // 80 % 2], 10 * k, "2021-07-01", "01:00:00", "2021-07-01", "02:00:00",
             100.0, float(k), 1.0, "missing", "P1") for k in range(320)]
    late = [(999, "1", "EX-3", "EX", "PLANT A1", "20001", "A", 100, *rows[0][8:])]
    sink = inc.CampaignSink(str(tmp_path / "out"), buckets=8)
    for batch_id, part in enumerate((rows[:200], rows[200:], late, late)):
        sink(_schedule(spark, part), min(batch_id, 2))
    whole = rep.campaigns_from_rows(rep.clean_extrusion(_schedule(spark, rows + late), keep_src_ord=True), None)
    got = sorted(tuple(r) for r in inc.read_campaigns(spark, str(tmp_path / "out")).collect())
    assert got == sorted(tuple(r) for r in whole.select(*inc.CAMPAIGN_STREAM_COLS).collect())
    assert sum(p.is_dir() for p in (tmp_path / "out").rglob("*")) <= 2 + 3 + 2 + 2 * 8
