"""Whether accepted demand fits the machines, before anything is scheduled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import week_start
from plantline.plans.planning import DemandCheck, shared_checks
from plantline.sources.stores import computed_once
from plantline.tables import Tables


def rough_cut_capacity(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, chk: DemandCheck | None = None) -> DataFrame:
    """Machine hours that accepted demand needs per area, plant and week, against the hours of the plant's lines.

    Packing takes place at an order's plant in the week it is due, at the good's best rate there. Each component is extruded
    at the plant with its best rate (ties: the first by name) in the week its material must be ready. Pounds without any
    rate need no hours. ``load`` is the share of all lines' hours that is needed; above 1 the demand does not fit.
    """
    chk = chk or DemandCheck(t, cfg)
    demand = computed_once(chk.accepted().groupBy(
        "finished_good", F.col("location").alias("plant"), week_start("due_date").alias("due_week"),
        week_start("raw_material_date").alias("material_week")).agg(F.sum("demand_pounds").alias("pounds")), "accepted-pounds")

    packing = chk.packing.groupBy("finished_good", "plant").agg(F.max("pounds_per_hour").alias("rate"))
    packed = demand.join(packing, ["finished_good", "plant"], "left").select(
        F.lit("PACK").alias("area"), "plant", F.col("due_week").alias("week_start"), "pounds", "rate")

    # The smallest struct holds the highest rate, then the first name; a missing rate comes last.
    place = F.struct(F.col("pounds_per_hour").isNull(), -F.col("pounds_per_hour"), F.col("location"))
    extrusion = chk.extrusion.groupBy("component_formula").agg(
        F.min_by("location", place).alias("plant"), F.max("pounds_per_hour").alias("rate"))
    shares = chk.recipes.groupBy("finished_good", "component_formula").agg(F.sum("blend_percentage").alias("share"))
    extruded = demand.drop("plant").join(shares.filter("share is not null"), "finished_good").join(extrusion, "component_formula", "left").select(
        F.lit("EXTR").alias("area"), "plant", F.col("material_week").alias("week_start"), (F.col("pounds") * F.col("share")).alias("pounds"), "rate")

    lines = t.work_centers.groupBy("area", F.col("model_plant").alias("plant")).agg(F.count_distinct("work_center").alias("lines"))
    needed = packed.unionByName(extruded).groupBy("area", "plant", "week_start").agg(
        F.sum("pounds").alias("pounds"), F.coalesce(F.sum(F.try_divide("pounds", "rate")), F.lit(0.0)).alias("hours"))
    return needed.join(lines, ["area", "plant"], "left").select(
        "area", "plant", "week_start", "pounds", "hours", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.try_divide("hours", cfg.week_hours * F.col("lines")).alias("load"))


def rough_cut_capacity_at(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rough_cut_capacity(t, chk=shared_checks(t))
