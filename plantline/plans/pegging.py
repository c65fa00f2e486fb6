"""Which extrusion rows feed which packing rows, to see what a delayed or faulty batch affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import seconds_between, text_date
from plantline.operators.ordered import next_in_order, overlaps, running_total
from plantline.plans.planning import blend_recipes
from plantline.plans.reporting import at_hour
from plantline.sources.stores import computed_once
from plantline.tables import Tables

#: Pounds are added up exactly, so that links do not depend on how the work is split.
POUNDS = "decimal(28,10)"
#: In hours.
HALF_SECOND = 0.5 / 3600


def component_supply(t: Tables) -> DataFrame:
    """Extruded pounds per schedule row: ``run``, ``component_formula``, ``time`` (when it ends), ``pounds``, ``src_ord``."""
    rows = t.schedule_bulk.filter("prod_att > 0").withColumn("day", text_date("ending"))
    return rows.select("run", F.col("bulk_code").alias("component_formula"), at_hour("day", "ending_hour").alias("time"),
                       F.col("prod_att").alias("pounds"), "src_ord")


def component_needs(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pounds of each component that a packing row takes: ``run``, ``component_formula``, ``time`` (its earliest start),
    ``pounds``, ``machine``, ``machines_sequences``, ``sku``."""
    keys = ["run", "machine", "machines_sequences", "sku"]
    packed = t.schedule_sku.withColumn("day", text_date("starting_date")).groupBy(*keys).agg(
        F.sum("demand_attained_pounds").alias("packed"), F.min(at_hour("day", "starting_hour")).alias("time"))
    shares = blend_recipes(t, cfg).groupBy(F.col("finished_good").alias("sku"), "component_formula").agg(
        F.sum("blend_percentage").alias("share"))
    return packed.join(shares, "sku").select(
        "run", "component_formula", "time", (F.col("packed") * F.col("share")).alias("pounds"), *keys[1:])


def supply_pegging(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, least_pounds: float = 0.01) -> DataFrame:
    """One row for each extrusion row and packing row that it feeds, with the pounds and the hours between them.

    Within a run, a component is used in the order in which it is made, and goes to packing rows in the order in which they
    start; rows without a readable time come last. Facilities and stock play no part. What is made beyond all needs,
    or needed beyond all that is made, gives no row, and neither do links below ``least_pounds``. ``hours_ahead`` is negative
    where packing starts before extrusion ends.
    """
    both = component_supply(t).withColumn("made", F.lit(True)).unionByName(
        component_needs(t, cfg).withColumn("made", F.lit(False)), allowMissingColumns=True)
    both = both.withColumns({"pounds": F.col("pounds").cast(POUNDS), "untimed": F.col("time").isNull()}).filter("pounds > 0")
    line = ["run", "component_formula"]
    placed = running_total(both, [*line, "made"], ["untimed", "time", "src_ord", "machine", "machines_sequences", "sku"], "pounds", "end")
    links = overlaps(placed.select(*line, "made", "end", F.struct("time", "src_ord", "machine", "machines_sequences", "sku").alias("row")),
                     line, "made", "end", "row")
    return links.filter(F.col("length") >= F.lit(least_pounds)).select(
        *line, F.col("left.src_ord").alias("supply_src_ord"), "right.machine", "right.machines_sequences", "right.sku",
        F.col("length").cast("double").alias("pounds"), (seconds_between("left.time", "right.time") / 3600.0).alias("hours_ahead"))


def outage_delays(t: Tables, outage_hours: float = 24.0) -> DataFrame:
    """By how much each extrusion row is late if its machine stands still just before its first row: ``src_ord``, ``delay`` (hours).

    Idle time between rows, in order of their starts, makes up for the delay, and a delay made up never comes back. So what is left is the
    outage less all idle time before a row. Rows without a readable interval are left out.
    """
    machine, order = ["run", "machine"], ["start", "src_ord"]
    rows = t.schedule_bulk.withColumns({"first_day": text_date("starting"), "last_day": text_date("ending")}).select(
        *machine, "src_ord", at_hour("first_day", "starting_hour").alias("start"), at_hour("last_day", "ending_hour").alias("end"))
    rows = next_in_order(rows.filter("end >= start"), machine, order, ["start"], "following", keep_slices=True)
    idle = F.greatest(F.coalesce(seconds_between("end", "following.start"), F.lit(0)), F.lit(0))
    made_up = running_total(rows.withColumn("idle", idle), machine, order, "idle", "total")
    return made_up.select(*machine, "src_ord", F.greatest(
        F.lit(outage_hours) - (F.col("total") - F.col("idle")) / 3600.0, F.lit(0.0)).alias("delay"))


def extruder_outage_impact(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, outage_hours: float = 24.0) -> DataFrame:
    """For each run and extruder, the packing that a stop of ``outage_hours`` would delay.

    Every extruder is judged alone. A packing row is late by the delay of what feeds it less the hours between them. Delays of up
    to half a second count as none; extruders without any are listed with 0.
    """
    late = computed_once(outage_delays(t, outage_hours).filter(F.col("delay") > HALF_SECOND), "delayed-rows")
    links = supply_pegging(t, cfg).filter("hours_ahead is not null").select(
        F.col("supply_src_ord").alias("src_ord"), F.struct("machine", "machines_sequences", "sku").alias("packing_row"), "pounds", "hours_ahead")
    packing = late.join(links, "src_ord").withColumn("late", F.col("delay") - F.greatest("hours_ahead", F.lit(0.0))).filter(
        F.col("late") > HALF_SECOND).groupBy("run", "machine").agg(
        F.count_distinct("packing_row").alias("packing_rows"), F.sum("pounds").alias("pounds"), F.max("late").alias("longest_delay"))
    rows = late.groupBy("run", "machine").agg(F.count("*").alias("extrusion_rows"))
    return t.schedule_bulk.select("run", "machine").distinct().join(rows, ["run", "machine"], "left").join(
        packing, ["run", "machine"], "left").select("run", "machine", *[
            F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in
            (("extrusion_rows", "long"), ("packing_rows", "long"), ("pounds", "double"), ("longest_delay", "double"))])


def extruder_outage_impact_at(spark: SparkSession, root: str) -> DataFrame:
    return extruder_outage_impact(Tables(spark, root))


def supply_pegging_at(spark: SparkSession, root: str) -> DataFrame:
    return supply_pegging(Tables(spark, root))
