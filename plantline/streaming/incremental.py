"""Keeping planning aggregates current while source rows arrive as streams.

The aggregates (hours per machine and day, open demand per item, stock per item and facility)
are Structured Streaming aggregations in *update* mode: Spark keeps the running totals in its
state store, and each micro-batch emits only the keys whose totals changed. The sink is a
``foreachBatch`` writer that merges them into a table of a fixed number of hash buckets. Each bucket has two
versions, and a batch replaces the older one, so a crash leaves the newer one whole and a replayed batch neither loses nor
double-counts rows. Readers scan current rows only, however long the stream has run.

Campaigns depend on row order, so a late row can split or join campaigns already published.
Their sink keeps every arrived row, and per micro-batch relabels each
touched (run, machine) schedule from the last stored campaign ahead of the batch's earliest new
row, replacing only those schedules' hash buckets of the campaign table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import round_even
from plantline.operators.intervals import split_by_day
from plantline.plans.reporting import at_hour, campaigns_from_rows, clean_extrusion

BATCH_COL = "_batch"


# ---------------------------------------------------------------------------------------------
# Sinks


class KeyedUpsertSink:
    """``foreachBatch`` sink for update-mode aggregates: keeps one row per key, that of the latest batch.

    Rows lie in ``path/_slot=<0 or 1>/_bucket=<hash of the keys>``. A batch rewrites only the buckets of its keys, each into the slot
    that doesn't hold the bucket's current version.
    """

    def __init__(self, path: str, keys: Sequence[str], buckets: int = 32):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, values = batch.sparkSession, [c for c in batch.columns if c not in self.keys]
        new = batch.withColumn("_bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).persist()
        try:
            touched = [r[0] for r in new.select("_bucket").distinct().collect()]
            if not touched:
                return
            rows = new.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in batch.schema)}"
            # A version of this batch itself is left from an attempt that failed.
            slots = current_slots(spark, self.path, before=batch_id)
            if slots:
                old = read_slots(spark, self.path, schema, {b: slot for b, slot in slots.items() if b in touched})
                rows = rows.unionByName(old.select(*rows.columns))
            merged = rows.groupBy("_bucket", *self.keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v")).select(
                *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.lit(batch_id).cast("long").alias(BATCH_COL),
                F.when(F.col("_bucket").isin([b for b, slot in slots.items() if slot == 0]), 1).otherwise(0).alias("_slot"), "_bucket")
            merged.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "_slot", "_bucket").parquet(self.path)
        finally:
            new.unpersist()


def current_slots(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The slot of each bucket's latest version, or of its latest one before a batch. Reads one column of one value per file."""
    try:
        versions = spark.read.schema(f"{BATCH_COL} long, _slot int, _bucket int").parquet(path)
    except AnalysisException:  # nothing stored yet
        return {}
    if before is not None:
        versions = versions.filter(F.col(BATCH_COL) < before)
    return {r["_bucket"]: r["_slot"] for r in versions.groupBy("_bucket").agg(F.max_by("_slot", BATCH_COL).alias("_slot")).collect()}


def read_slots(spark: SparkSession, path: str, schema: str, slots: Mapping[int, int]) -> DataFrame:
    """The rows of the given versions; Spark skips all other folders."""
    current = F.lit(False)
    for slot in (0, 1):
        current = current | ((F.col("_slot") == slot) & F.col("_bucket").isin([b for b, own in slots.items() if own == slot]))
    return spark.read.schema(f"{schema}, {BATCH_COL} long, _slot int, _bucket int").parquet(path).filter(current)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current row of every key; no rows before the first batch."""
    slots = current_slots(spark, path)
    if not slots:
        return spark.createDataFrame([], schema)
    return read_slots(spark, path, schema, slots).drop(BATCH_COL, "_slot", "_bucket")


def start_upsert(agg: DataFrame, keys: Sequence[str], out_dir: str, checkpoint_dir: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into a :class:`KeyedUpsertSink`."""
    w = agg.writeStream.outputMode("update").foreachBatch(KeyedUpsertSink(out_dir, keys)).option(
        "checkpointLocation", checkpoint_dir)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ---------------------------------------------------------------------------------------------
# Extruder hours per machine and day


DAILY_HOURS_KEYS = ("run", "work_center", "starting_date")
DAILY_HOURS_SCHEMA = "run string, work_center string, starting_date date, hours double, pieces long"


def daily_hours_updates(schedule_rows: DataFrame) -> DataFrame:
    """Scheduled extruder hours and pieces per (run, machine, day) from extrusion schedule rows
    (a stream or a table); each row is cleaned and cut at midnight on its own, then summed."""
    f = clean_extrusion(schedule_rows).filter(F.col("item_number") != "0")
    f = f.withColumn("_s", at_hour("starting_date", "starting_hour")).withColumn("_e", at_hour("ending_date", "ending_hour"))
    pieces = split_by_day(f, "_s", "_e").filter(F.col("starting_date").isNotNull())
    return pieces.groupBy(*DAILY_HOURS_KEYS).agg(
        F.sum(F.col("hours").cast("decimal(38,6)")).alias("hours"), F.count(F.lit(1)).alias("pieces")
    ).select(*DAILY_HOURS_KEYS, F.col("hours").cast("double").alias("hours"), "pieces")


def read_daily_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, DAILY_HOURS_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Open demand per item


OPEN_DEMAND_KEYS = ("item_number", "category_code")
OPEN_DEMAND_SCHEMA = "item_number string, category_code string, orders long, demand double"


def open_demand_updates(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """Open order count and remaining demand per (item, category) from work-order rows (stream)
    joined to the static collapsed item master. Each row's demand is rounded before summing."""
    items = attrs.select("item_number", "category_code", "item_weight")
    o = orders.filter(F.col("order_status") == "1").join(items, "item_number", "inner")
    o = o.filter(((F.col("category_code") == "INT") & (F.col("operation") == "20"))
                 | ((F.col("category_code") == "FG") & (F.col("operation") == "10")))
    rem = F.col("planned_qty") - F.col("completed_qty")
    d = F.when(F.col("category_code") == "FG", rem * F.col("item_weight")).otherwise(rem)
    o = o.withColumn("_d", d).filter(F.col("_d") > 0).withColumn("_d", round_even("_d", 1))
    return o.groupBy(*OPEN_DEMAND_KEYS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("_d").cast("decimal(38,1)")).alias("demand")
    ).select(*OPEN_DEMAND_KEYS, "orders", F.col("demand").cast("double").alias("demand"))


def read_open_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, OPEN_DEMAND_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Bulk stock per intermediate and facility


POSITION_KEYS = ("component_formula", "facility")
POSITION_SCHEMA = "component_formula string, facility string, actual double"


def inventory_position_updates(inventory: DataFrame, attrs: DataFrame, work_centers: DataFrame) -> DataFrame:
    """Status-A stock pounds per (intermediate, modelled facility) from inventory rows (stream)
    joined to the static item master and work centers."""
    facilities = work_centers.select("facility").filter(F.col("facility").isNotNull()).distinct()
    items = attrs.filter((F.col("category_code") == "INT") & F.col("item_weight").isNotNull()).select(
        "item_number", "item_weight")
    inv = inventory.filter(F.col("item_status") == "A").join(facilities, "facility", "inner")
    inv = inv.join(items, "item_number", "inner")
    return inv.groupBy(F.col("item_number").alias("component_formula"), "facility").agg(
        F.coalesce(F.sum(F.col("stock_quantity") * F.col("item_weight")), F.lit(0.0)).alias("actual")
    )


def read_inventory_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, POSITION_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Campaigns


CAMPAIGN_STREAM_COLS = ("run", "work_center", "sequence", "item_number", "starting_date", "starting_hour",
                        "ending_date", "ending_hour", "demand", "production", "hours")
CAMPAIGN_STREAM_SCHEMA = ("run string, work_center string, sequence long, item_number string, starting_date date, "
                          "starting_hour string, ending_date date, ending_hour string, demand double, "
                          "production double, hours double")
CAMPAIGN_STORE_SCHEMA = f"{CAMPAIGN_STREAM_SCHEMA}, first_row long"


class CampaignSink:
    """``foreachBatch`` sink that keeps campaigns current as extrusion rows arrive.

    Each batch's rows go to ``out/rows/_batch=<batch>``. New rows cannot
    move a campaign boundary that lies before the last stored campaign starting ahead of the
    earliest of them, so per touched schedule only the rows from that campaign's start on are
    relabelled; earlier campaigns are kept as stored. When no stored campaign starts ahead of the new rows
    (a schedule's first batch, or a late row before all others) the whole schedule is relabelled.
    A late row inside or next to a campaign therefore revises, splits or merges it.

    Campaigns lie in ``out/campaigns`` in hash buckets of their schedules, in two versions like those of
    :class:`KeyedUpsertSink`. A batch rewrites the buckets of the schedules that it touches, so the number of folders doesn't depend
    on the number of schedules, and a restart from the checkpoint neither loses nor repeats rows.
    """

    def __init__(self, out_dir: str, cfg: PlanningConfig = DEFAULT_CONFIG, buckets: int = 32):
        self.out = out_dir.rstrip("/")
        self.cfg = cfg
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # nothing arrived, so no schedule changed
            return
        spark, keys = batch.sparkSession, ["run", "work_center"]
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")
        rows = clean_extrusion(batch, keep_src_ord=True).withColumn("_bucket", bucket)
        # In order of their buckets, so that later batches skip what they don't need.
        rows.sortWithinPartitions("_bucket").write.mode("overwrite").parquet(f"{self.out}/rows/{BATCH_COL}={batch_id}")
        arrived = spark.read.schema(rows.schema).parquet(f"{self.out}/rows")
        new = spark.read.schema(rows.schema).parquet(f"{self.out}/rows/{BATCH_COL}={batch_id}").groupBy(*keys, "_bucket").agg(
            F.min(F.struct("sequence", "src_ord")).alias("_new")).persist()
        try:
            touched = [r[0] for r in new.select("_bucket").distinct().collect()]
            # A version of this batch itself is left from an attempt that failed.
            slots = {b: slot for b, slot in current_slots(spark, f"{self.out}/campaigns", before=batch_id).items() if b in touched}
            stored = (read_slots(spark, f"{self.out}/campaigns", CAMPAIGN_STORE_SCHEMA, slots) if slots
                      else spark.createDataFrame([], CAMPAIGN_STORE_SCHEMA)).select(*CAMPAIGN_STREAM_COLS, "first_row")
            # A campaign's start and a row's position compare as (sequence, source order).
            start = F.struct(F.col("sequence").alias("sequence"), F.col("first_row").alias("src_ord"))
            starts = stored.join(new, keys).filter(start < F.col("_new")).groupBy(*keys).agg(F.max(start).alias("_from"))
            bounds = new.join(starts, keys, "left").select(*keys, "_from", F.lit(True).alias("_touched"))
            redo = arrived.filter(F.col("_bucket").isin(touched)).join(bounds, keys).filter(
                F.col("_from").isNull() | (F.struct("sequence", "src_ord") >= F.col("_from"))).drop("_bucket", "_from", "_touched")
            redone = campaigns_from_rows(redo, None, self.cfg, keep_first_row=True).select(*CAMPAIGN_STREAM_COLS, "first_row")
            kept = stored.join(bounds, keys, "left").filter(F.col("_touched").isNull() | (start < F.col("_from"))).select(*redone.columns)
            kept.unionByName(redone).withColumns({BATCH_COL: F.lit(batch_id).cast("long"), "_bucket": bucket}).withColumn(
                "_slot", F.when(F.col("_bucket").isin([b for b, slot in slots.items() if slot == 0]), 1).otherwise(0)).hint(
                "rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "_slot", "_bucket").parquet(f"{self.out}/campaigns")
        finally:
            new.unpersist()


def start_campaigns(schedule_rows: DataFrame, out_dir: str, checkpoint_dir: str,
                    cfg: PlanningConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    w = schedule_rows.writeStream.foreachBatch(CampaignSink(out_dir, cfg)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_campaigns(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current campaigns of every schedule the stream has seen."""
    return read_latest(spark, f"{out_dir.rstrip('/')}/campaigns", CAMPAIGN_STREAM_SCHEMA)
