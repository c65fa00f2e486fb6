"""Analyses built on the planning tables: multi-level requirements, rate distributions and a
model of attained extrusion pounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import recode
from plantline.operators.graph import flow_down
from plantline.plans.planning import DemandCheck, extrusion_rates, item_attributes, packing_rates
from plantline.sources.stores import computed_once
from plantline.tables import Tables


def bom_edges(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted component edges (parent, child, share) of every item that has a BOM.

    Each parent uses its lines at its chosen facility (its default facility when it has lines
    there, else the facility of its first line in extract order) with that facility's code.
    share = quantity / total of the non-null quantities; a NULL or zero total gives no edge.
    """
    attrs = item_attributes(t).select("item_number", "default_facility")
    lines = t.bom.join(attrs, "item_number", "left")
    chosen = lines.groupBy("item_number").agg(
        F.coalesce(F.bool_or(F.col("facility") == F.col("default_facility")), F.lit(False)).alias("_is_default"),
        F.first("default_facility", ignorenulls=True).alias("_default"),
        F.min_by("facility", "src_ord").alias("_first"),
    ).select("item_number", F.when(F.col("_is_default"), F.col("_default")).otherwise(F.col("_first")).alias("_chosen"))
    kept = lines.join(chosen, "item_number").filter(
        (F.col("facility") == F.col("_chosen")) & (F.col("bom_code") == recode("facility", cfg.facility_bom_codes))
    )
    totals = kept.groupBy("item_number").agg(F.sum("quantity").alias("_total"))
    e = kept.join(totals, "item_number").select(
        F.col("item_number").alias("parent"), F.col("component_item_number").alias("child"),
        F.try_divide(F.col("quantity"), F.col("_total")).alias("share"),
    )
    return e.filter(F.col("share").isNotNull())


def multi_level_requirements(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted finished-good demand exploded through every BOM level: pounds per item reached,
    summed over all paths, and the deepest level at which the item is needed."""
    acc = DemandCheck(t, cfg).accepted()
    start = acc.groupBy(F.col("finished_good").alias("item")).agg(F.sum("demand_pounds").alias("amount"))
    reached = flow_down(start, bom_edges(t, cfg))
    return reached.select(F.col("item").alias("item_number"), F.col("amount").alias("pounds"),
                          F.col("level").cast("int").alias("max_level"))


def approx_rate_quantiles(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of packing and extrusion rates per ERP work center code.

    ``percentile_approx`` keeps a mergeable sketch per code, so the quartiles are combined
    map-side; with the default accuracy the rank error is 1/10000 of the count.
    """
    attrs = item_attributes(t)
    rates = packing_rates(t, cfg, attrs).select("code", "pounds_per_hour").unionByName(
        extrusion_rates(t, cfg, attrs).select("code", "pounds_per_hour")
    ).filter(F.col("pounds_per_hour").isNotNull())
    g = rates.groupBy("code").agg(
        F.count(F.lit(1)).alias("rates"),
        F.percentile_approx("pounds_per_hour", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("code", "rates", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def attainment_features(t: Tables) -> DataFrame:
    """One row per extrusion schedule row with the model's inputs and the attained pounds."""
    s = t.schedule_bulk
    return s.select(
        "src_ord", "run", F.col("machine"), F.col("bulk_code").alias("item_number"),
        F.col("prod_planned").alias("planned"), F.col("hours"), F.col("prod_att").alias("attained"),
    )


def attainment_model(t: Tables, test_fraction: float = 0.2, optimism: float = 0.95, seed: int = 7) -> DataFrame:
    """Learn attained extrusion pounds from planned pounds, machine, item and run hours.

    Each item and machine has an attainment ratio, its attained pounds over its planned pounds. Rare ones lean towards the
    ratio of all rows, and a training row's own pounds don't count towards its ratios. A linear model on planned
    pounds, hours and the pounds that either ratio leads to expect is fitted with Spark ML on a hash-chosen training share
    of the rows. Every row is scored. A row is flagged ``optimistic`` when the model expects less than
    ``optimism`` times the planned pounds.
    ``split`` tells training rows from the held-out rows used to measure accuracy.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = attainment_features(t).fillna({"hours": 0.0})
    bucket = F.pmod(F.xxhash64(F.col("src_ord"), F.lit(seed)), F.lit(1000)) / 1000.0
    df = df.withColumn("split", F.when(bucket < test_fraction, F.lit("test")).otherwise(F.lit("train")))
    learned = F.col("planned").isNotNull() & F.col("attained").isNotNull() & (F.col("split") == "train")
    train = df.filter(learned)
    typical, overall = train.agg(F.avg("planned"), F.try_divide(F.sum("attained"), F.sum("planned"))).first()
    typical, overall = typical or 1.0, 1.0 if overall is None else overall
    for key in ("machine", "item_number"):
        sums = train.groupBy(key).agg(F.sum("attained").alias("_attained"), F.sum("planned").alias("_planned"))
        others = [F.coalesce(F.col(f"_{c}") - F.when(learned, F.col(c)).otherwise(0.0), F.lit(0.0)) for c in ("attained", "planned")]
        ratio = F.try_divide(others[0] + typical * overall, others[1] + typical)
        # Machines are few, so only the items' totals need the rows to be dealt out.
        df = df.join(F.broadcast(sums) if key == "machine" else sums, key, "left").withColumn(
            f"_by_{key}", F.col("planned") * F.coalesce(ratio, F.lit(overall))).drop("_attained", "_planned")
    df = computed_once(df, "attainment-features")  # read by the fit and by the scoring
    stages = [
        VectorAssembler(inputCols=["planned", "hours", "_by_machine", "_by_item_number"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="attained", predictionCol="predicted", regParam=1e-3),
    ]
    model = Pipeline(stages=stages).fit(df.filter(learned))
    scored = model.transform(df.filter(F.col("planned").isNotNull()))
    return scored.select(
        "src_ord", "run", "machine", "item_number", "planned", "hours", "attained", "predicted",
        (F.col("predicted") < F.col("planned") * optimism).alias("optimistic"), "split",
    )


def multi_level_requirements_at(spark: SparkSession, root: str) -> DataFrame:
    return multi_level_requirements(Tables(spark, root))


def approx_rate_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_rate_quantiles(Tables(spark, root))


def attainment_model_at(spark: SparkSession, root: str) -> DataFrame:
    return attainment_model(Tables(spark, root))
