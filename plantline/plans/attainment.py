"""How well the released schedules serve work orders: coverage of demand and due dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import text_date
from plantline.operators.ordered import collapse_runs
from plantline.plans.planning import open_work_orders
from plantline.plans.reporting import at_hour
from plantline.tables import Tables

#: Sums of pounds are exact, so that they do not depend on how the work is split.
POUNDS = "decimal(28,6)"


def late_packing_orders(t: Tables) -> DataFrame:
    """Per work order, when its last packing ends against its due date, and the pounds packed late.

    An order's due date is the earliest on its rows. Rows without a readable end count as packed, but never as
    late. Pounds are summed per order and day first, so an order with very many rows is no burden to
    one task.
    """
    rows = t.table("order_packing").filter(F.col("work_order") != "missing").select(
        "work_order", text_date("original_due_date").alias("due"), text_date("ending_date").alias("day"), "ending_hour",
        "demand_attained_pounds")
    rows = rows.withColumn("end", at_hour("day", "ending_hour"))
    days = rows.groupBy("work_order", F.to_date("end").alias("day")).agg(
        F.min("due").alias("due"), F.max("end").alias("end"), F.sum("demand_attained_pounds").alias("pounds"))
    days = days.withColumn("due", F.min("due").over(Window.partitionBy("work_order")))
    orders = days.groupBy("work_order").agg(
        F.first("due").alias("due_date"), F.max("end").alias("last_end"), F.sum("pounds").alias("packed_pounds"),
        F.coalesce(F.sum(F.when(F.col("day") > F.col("due"), F.col("pounds"))), F.lit(0.0)).alias("late_pounds"))
    return orders.select(
        "work_order", "due_date", F.col("last_end").cast("timestamp_ntz").alias("last_end"),
        F.date_diff(F.to_date("last_end"), "due_date").alias("days_late"), "packed_pounds", "late_pounds")


def work_order_schedule_coverage(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per open intermediate order, the pounds that extrusion is scheduled to make for it against its demand.

    Only slots that name the order and make its item count. Orders without any are listed with 0.
    """
    orders = open_work_orders(t, cfg, orders=t.work_orders.distinct()).filter(F.col("category_code") == "INT").groupBy(
        F.col("work_order_number").alias("work_order"), "item_number").agg(F.sum("demand").alias("demand"))
    slots = t.table("order_extrusion").groupBy("work_order", F.col("bulk_code").alias("item_number")).agg(
        F.count("*").alias("slots"), F.sum("prod_att").alias("scheduled"),
        F.min(text_date("starting")).alias("first_day"), F.max(text_date("ending")).alias("last_day"))
    scheduled = F.coalesce("scheduled", F.lit(0.0))
    return orders.join(slots, ["work_order", "item_number"], "left").select(
        "work_order", "item_number", "demand", F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
        scheduled.alias("scheduled"), F.try_divide(scheduled, "demand").alias("coverage"), "first_day", "last_day")


def schedule_run_scorecard(t: Tables) -> DataFrame:
    """Whole schedule runs side by side: pounds made, packed, late and left over, and changeovers between items.

    Placeholder items (``0``) make no pounds, but changing to or from one is a changeover. Packed pounds are late if packing ends on a day
    after the due date. A run that only one of the schedules or the backlog names is listed too.
    """
    def pounds(c: str) -> Column:
        return F.sum(F.col(c).cast(POUNDS))

    made = t.schedule_bulk.filter("bulk_code != '0'").groupBy("run").agg(pounds("prod_att").alias("extruded_pounds"))
    items = collapse_runs(t.schedule_bulk, ["run", "machine"], ["extruder_sequence", "src_ord"], "bulk_code")
    changes = items.groupBy("run", "machine").agg((F.count("*") - 1).alias("n")).groupBy("run").agg(F.sum("n").alias("changeovers"))
    packed = t.schedule_sku.withColumn("packed", F.when(F.col("sku") != "0", F.col("demand_attained_pounds"))).withColumn(
        "late", F.when(text_date("ending_date") > text_date("original_due_date"), F.col("packed")))
    packed = packed.groupBy("run").agg(
        pounds("packed").alias("packed_pounds"), pounds("late").alias("late_pounds"),
        F.sum(F.when(F.col("sku") != "0", F.col("production_demand_pounds")).cast(POUNDS)).alias("asked_pounds"))
    left = t.unpacked_backlog.groupBy("run").agg(pounds("amount_unpacked").alias("backlog_pounds"))
    runs = changes.join(made, "run", "left").join(packed, "run", "full").join(left, "run", "full")
    names = ("extruded_pounds", "changeovers", "asked_pounds", "packed_pounds", "late_pounds", "backlog_pounds")
    return runs.select("run", *[F.coalesce(c, F.lit(0)).cast("long" if c == "changeovers" else "double").alias(c) for c in names])


def schedule_run_scorecard_at(spark: SparkSession, root: str) -> DataFrame:
    return schedule_run_scorecard(Tables(spark, root))


def late_packing_orders_at(spark: SparkSession, root: str) -> DataFrame:
    return late_packing_orders(Tables(spark, root))


def work_order_schedule_coverage_at(spark: SparkSession, root: str) -> DataFrame:
    return work_order_schedule_coverage(Tables(spark, root))
