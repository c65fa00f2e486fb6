"""Pre-schedule planning tables: recipes, line rates, feasible demand, bulk stock, open orders.

Every function takes the input :class:`~plantline.tables.Tables` (or frames derived from them)
and returns a lazy DataFrame. Functions named ``*_at`` take ``(spark, root)`` and read the
tables stored under ``root``; they are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import (
    at_least,
    hourly_rate,
    minus_days,
    recode,
    round_even,
    truncate,
    upper_or_zero,
    week_start,
)
from plantline.operators.keyed import (
    first_non_null,
    first_per_key,
    first_row_value,
    flag_whole_group,
    key_violations,
    mark_matching,
    prefer_or_first,
    share_of_total,
)
from plantline.session import scratch_path, shared_dir
from plantline.sources.stores import computed_once, replace_slices
from plantline.tables import Tables

ATTRIBUTE_COLS = ("description", "category_code", "product_type", "default_facility", "item_weight",
                  "bag_weight", "legacy_code")

ORDER_COLS = ("work_order_number", "item_number", "facility", "work_center", "order_status", "operation",
              "planned_qty", "completed_qty", "planned_start", "planned_end", "purchase_order")

CAUSE_NOT_IN_BREAKOUT = "Finished good not in breakout"
CAUSE_NO_EXTRUSION_RATE = "At least one component has no extrusion rate"
CAUSE_NO_PACKING_RATE = "Finished good has no packing rate"


def process_date_col(process_date: dt.date | str | None) -> Column:
    """The job's process date as a date literal; today's date in the session zone when unset."""
    if process_date is None:
        return F.current_date()
    return F.lit(str(process_date)).cast("date")


def schedule_run(t: Tables) -> Column:
    """Run id of the extrusion schedule row that comes first in extract order."""
    return first_row_value(t.schedule_bulk, F.col("run"), F.col("src_ord"))


def run_col(t: Tables, run: str | None) -> Column:
    return F.lit(run) if run is not None else schedule_run(t)


# ---------------------------------------------------------------------------------------------
# Item master


def item_attributes(t: Tables) -> DataFrame:
    """One row per item: each attribute's first non-null value in extract order.

    The aggregate is combined map-side, so an item repeated on many rows costs one partial row
    per task. Where :func:`collapse_master` has run on ``t``, its stored result is read instead.
    """
    if t.attributes is not None:
        return t.attributes
    return first_per_key(t.item_master, ["item_number"], "src_ord", list(ATTRIBUTE_COLS))


def collapse_master(t: Tables) -> Tables:
    """Compute :func:`item_attributes` now, once, for jobs whose plans look items up many times."""
    t.attributes = computed_once(item_attributes(t), "item_attributes")
    return t


def item_key_violations(t: Tables) -> DataFrame:
    """Item numbers on more than one item-master row, with their row counts."""
    return key_violations(t.item_master, ["item_number"], "row_count")


# ---------------------------------------------------------------------------------------------
# Recipes (blend breakout)


def _usable_fg_lines(t: Tables, attrs: DataFrame) -> DataFrame:
    """BOM lines of finished goods that have both a unit weight and a bag weight."""
    fg = attrs.filter(
        (F.col("category_code") == "FG") & F.col("item_weight").isNotNull() & F.col("bag_weight").isNotNull()
    ).select("item_number", "default_facility", "bag_weight")
    return t.bom.join(fg, "item_number", "inner")


def _chosen_facility(lines: DataFrame) -> DataFrame:
    """Per item: its default facility when some line is there, else the first line's facility."""
    chosen = prefer_or_first(lines, "item_number", "facility", "default_facility", "src_ord", out="chosen_facility")
    return chosen.withColumnRenamed("is_preferred", "is_default")


def fg_facility_choice(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each finished good with a usable BOM: the facility whose BOM the recipes use."""
    lines = _usable_fg_lines(t, item_attributes(t))
    chosen = _chosen_facility(lines)
    at_chosen = lines.join(chosen, "item_number").filter(F.col("facility") == F.col("chosen_facility"))
    stats = at_chosen.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.bool_or(F.col("bom_code") == recode("facility", cfg.facility_bom_codes)), F.lit(False)).alias("code_ok"),
    )
    return chosen.join(stats, "item_number", "left").select(
        "item_number", "chosen_facility", "is_default",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("code_ok"), F.lit(False)).alias("code_ok"),
    )


def recipe_lines(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, attrs: DataFrame | None = None) -> DataFrame:
    """Intermediate component lines of each finished good at its chosen facility and BOM code,
    with the blend share of each line. Columns: item_number, facility, component_item_number,
    quantity, blend_percentage, bag_weight, legacy_code (of the component)."""
    attrs = item_attributes(t) if attrs is None else attrs
    lines = _usable_fg_lines(t, attrs)
    chosen = _chosen_facility(lines).select("item_number", "chosen_facility")
    kept = (
        lines.join(chosen, "item_number")
        .filter(F.col("facility") == F.col("chosen_facility"))
        .filter(F.col("bom_code") == recode("facility", cfg.facility_bom_codes))
    )
    comps = attrs.filter(F.col("category_code") == "INT").select(
        F.col("item_number").alias("component_item_number"), F.col("legacy_code").alias("component_legacy_code")
    )
    kept = kept.join(comps, "component_item_number", "inner")
    # One facility and code remain per item, so the (item, facility, code) total is the item's.
    return share_of_total(kept, ["item_number"], "quantity", "blend_percentage").select(
        "item_number", "facility", "bom_code", "component_item_number", "quantity", "blend_percentage",
        "bag_weight", "component_legacy_code",
    )


def _min_run_sizes(t: Tables) -> DataFrame:
    return t.item_facility.groupBy("item_number").agg(
        first_non_null("formula_min_run_size", "src_ord").alias("formula_min_run_size")
    )


def blend_recipes(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, weight_override: bool = False,
                  attrs: DataFrame | None = None) -> DataFrame:
    """Each finished good's intermediate components with blend shares and planning attributes.

    With ``weight_override`` the weight becomes the configured override weight (500 lb) for
    goods that have a planner row with account ``lb/Unit`` and measure 500.
    """
    lines = recipe_lines(t, cfg, attrs)
    plan = t.fg_plan.select("item_number", "family", "family_sequence")
    codes = t.bulk_codes.select(F.col("id").alias("component_legacy_code"), "type")
    runs = _min_run_sizes(t)
    df = (
        lines.join(plan, "item_number", "left")
        .join(codes, "component_legacy_code", "left")
        .join(runs, "item_number", "left")
    )
    weight = round_even("bag_weight", 2)
    if weight_override:
        listed = t.fg_plan.filter(
            (F.col("account") == cfg.override_account) & (F.col("measure") == F.lit(cfg.override_weight))
        ).select("item_number")
        df = mark_matching(df, listed, ["item_number"], "_override")
        weight = F.when(F.col("_override"), F.lit(cfg.override_weight)).otherwise(weight)
    return df.select(
        F.col("item_number").alias("finished_good"),
        F.coalesce(F.col("family"), F.lit("NONE")).alias("family"),
        F.col("component_item_number").alias("component_formula"),
        F.lit(0).cast("long").alias("color"),
        F.lit(0).cast("long").alias("shape"),
        upper_or_zero("type").alias("category"),
        F.col("type").alias("type_shape_size"),
        F.lit("0 - 0").alias("dry_liquid_digest"),
        F.col("blend_percentage"),
        F.coalesce(F.col("family_sequence"), F.lit("0")).alias("family_sequence"),
        F.lit(0).cast("long").alias("max_run_size_lb"),
        weight.cast("double").alias("weight"),
        F.coalesce(F.col("formula_min_run_size"), F.lit(0.0)).alias("minimum_run_size"),
    )


def recipe_share_check(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Finished goods whose recipe shares do not sum to one, or include a missing share."""
    r = blend_recipes(t, cfg)
    g = r.groupBy("finished_good").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("blend_percentage"), F.lit(0.0)).alias("share_sum"),
        F.count(F.when(F.col("blend_percentage").isNull(), 1)).alias("null_shares"),
    )
    return g.filter((F.col("null_shares") > 0) | (F.abs(F.col("share_sum") - 1.0) > 1e-9)).select(
        "finished_good", "lines", "share_sum", "null_shares"
    )


# ---------------------------------------------------------------------------------------------
# Line rates


def _rate_rows(t: Tables, cfg: PlanningConfig, area: str, category: str, attrs: DataFrame | None = None,
               weight_override: bool = False) -> DataFrame:
    attrs = item_attributes(t) if attrs is None else attrs
    routes = t.routing.filter(
        (F.col("use_status") == "2") & (F.col("bom_code") == recode("facility", cfg.facility_bom_codes))
    ).select("item_number", "work_center", "operation_time", "operation_time_units", "base_quantity")
    centers = t.work_centers.filter(F.col("area") == area).select(
        "work_center", "model_work_center", "model_plant", "isolate"
    )
    items = attrs.filter(F.col("category_code") == category).select("item_number", "item_weight")
    df = routes.join(centers, "work_center", "inner").join(items, "item_number", "inner")
    if weight_override:
        by_unit = t.fg_plan.filter((F.col("account") == "lb/Unit") & (F.col("measure") == 500)).select("item_number")
        df = mark_matching(df, by_unit, ["item_number"], "_by_unit").withColumn("item_weight", F.when(
            F.col("_by_unit") & (F.col("operation_time") > 0.01), F.lit(500.0)).otherwise(F.col("item_weight")))
    factor = recode("operation_time_units", cfg.time_unit_factors)
    num = F.col("base_quantity") * F.col("item_weight")
    den = factor * F.col("operation_time")
    keep = num.isNotNull() & den.isNotNull() & ~((num == 0) & (den == 0))
    rate = at_least(hourly_rate("base_quantity", "item_weight", factor, "operation_time"), cfg.rate_floor)
    return df.filter(keep).withColumn("pounds_per_hour", rate)


def packing_rates(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, attrs: DataFrame | None = None,
                  weight_override: bool = False) -> DataFrame:
    """Pounds per hour of each finished good on each modelled packline.

    With ``weight_override``, goods planned as 500 lb per unit weigh 500 lb on every routing step that
    takes more than 0.01 of its time unit, whatever the item master says.
    """
    df = _rate_rows(t, cfg, "PACK", "FG", attrs, weight_override)
    isolate = F.when(F.col("isolate") == "True", F.lit(1)).when(F.col("isolate") == "False", F.lit(0))
    return df.select(
        F.col("item_number").alias("finished_good"),
        F.col("model_plant").alias("plant"),
        F.col("model_work_center").alias("packline"),
        F.col("work_center").alias("code"),
        "pounds_per_hour",
        isolate.cast("int").alias("isolate"),
        recode("model_plant", cfg.plant_facilities).cast("string").alias("facility_code"),
    )


def extrusion_rates(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, attrs: DataFrame | None = None) -> DataFrame:
    """Pounds per hour of each intermediate on each modelled extruder."""
    df = _rate_rows(t, cfg, "EXTR", "INT", attrs)
    return df.select(
        F.col("item_number").alias("component_formula"),
        F.col("model_plant").alias("location"),
        F.col("model_work_center").alias("extruder"),
        F.col("work_center").alias("code"),
        "pounds_per_hour",
        F.lit(cfg.shrinkage).alias("shrinkage"),
    )


def routing_rate_rejects(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Routing rows that give no packing or extrusion rate, with the first reason.

    Planners mend rejected demand at its source with this list. Together with the rows behind the rates, it
    holds every routing row once.
    """
    centers = t.work_centers.groupBy("work_center").agg(
        F.lit(True).alias("_modelled"), F.max(F.col("area") == "PACK").alias("_packs"), F.max(F.col("area") == "EXTR").alias("_extrudes"))
    items = item_attributes(t).select("item_number", "category_code", "item_weight", F.lit(True).alias("_known"))
    rows = t.routing.join(centers, "work_center", "left").join(items, "item_number", "left")
    category = F.col("category_code")
    num = F.col("base_quantity") * F.col("item_weight")
    holds = {
        "BOM code": F.col("bom_code") == recode("facility", cfg.facility_bom_codes),
        "Inactive": F.col("use_status") == "2",
        "Work center not modelled": F.col("_modelled"),
        "Item unknown": F.col("_known"),
        "Area and category": (F.col("_packs") & (category == "FG")) | (F.col("_extrudes") & (category == "INT")),
        "Time unit": recode("operation_time_units", cfg.time_unit_factors).isNotNull(),
        "No rate": num.isNotNull() & F.col("operation_time").isNotNull() & ~((num == 0) & (F.col("operation_time") == 0)),
    }
    reason = F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in holds.items()])
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "item_number", "facility", "bom_code", "work_center", "reason")


# ---------------------------------------------------------------------------------------------
# Demand feasibility


class DemandCheck:
    """Finished-good demand classified by the three feasibility checks.

    Built once per job and shared by the accepted and rejected outputs, so both come from one
    classification. Checks 1 and 2 are worked out once per finished good before touching orders;
    only rejected orders are expanded by recipe line.
    """

    def __init__(self, t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, attrs: DataFrame | None = None,
                 recipes: DataFrame | None = None, extrusion: DataFrame | None = None,
                 packing: DataFrame | None = None):
        """Stored results (for example tables a refresh job has already written) may be passed
        in place of recomputing them."""
        self.t = t
        self.cfg = cfg
        self.attrs = item_attributes(t) if attrs is None else attrs
        self.recipes = blend_recipes(t, cfg, attrs=self.attrs) if recipes is None else recipes
        self.extrusion = extrusion_rates(t, cfg, self.attrs) if extrusion is None else extrusion
        self.packing = packing_rates(t, cfg, self.attrs) if packing is None else packing
        self._outcomes: DataFrame | None = None

    def goods(self) -> DataFrame:
        """Per finished good in the recipes: whether every component has an extrusion rate."""
        rated = self.extrusion.select(F.col("component_formula")).distinct().withColumn("_rated", F.lit(True))
        lines = self.recipes.select("finished_good", "component_formula").join(rated, "component_formula", "left")
        lines = lines.withColumn("_rated", F.coalesce(F.col("_rated"), F.lit(False)))
        return flag_whole_group(lines, ["finished_good"], "_rated", "recipe_ok").withColumn("in_breakout", F.lit(True))

    def eligible(self) -> DataFrame:
        """Finished-good order rows with positive demand pounds (all statuses and operations)."""
        items = self.attrs.filter(F.col("category_code") == "FG").select("item_number", "item_weight", "description")
        o = self.t.work_orders.join(items, "item_number", "inner")
        pounds = round_even((F.col("planned_qty") - F.col("completed_qty")) * F.col("item_weight"), 0)
        return o.withColumn("pounds", pounds).filter(F.col("pounds") > 0)

    def outcomes(self) -> DataFrame:
        """Eligible rows with ``cause``, the first check they fail (NULL: accepted), and their ``plant``.

        Only rows that pass the first two checks meet the work centers, so only they repeat for a center listed
        twice.
        """
        if self._outcomes is None:
            goods = self.goods().withColumnRenamed("finished_good", "item_number")
            centers = self.t.work_centers.select(F.col("work_center").alias("_wc"), F.col("model_plant").alias("plant"))
            pairs = self.packing.select(F.col("finished_good").alias("_fg"), F.col("plant").alias("_plant")).distinct()
            o = self.eligible().join(goods, "item_number", "left")
            o = o.join(centers, F.col("recipe_ok") & (F.col("work_center") == F.col("_wc")), "left")
            o = o.join(pairs, (F.col("item_number") == F.col("_fg")) & (F.col("plant") == F.col("_plant")), "left")
            cause = (F.when(F.col("in_breakout").isNull(), F.lit(CAUSE_NOT_IN_BREAKOUT))
                     .when(~F.col("recipe_ok"), F.lit(CAUSE_NO_EXTRUSION_RATE))
                     .when(F.col("_fg").isNull(), F.lit(CAUSE_NO_PACKING_RATE)))
            self._outcomes = o.withColumn("cause", cause).drop("_wc", "_fg", "_plant", "in_breakout", "recipe_ok")
        return self._outcomes

    def shared(self) -> DemandCheck:
        """Classify the orders now, once, for callers that need accepted and rejected demand."""
        shared_dir(self.t.spark)
        self._outcomes = self.outcomes().checkpoint()
        return self

    def accepted(self, process_date=None, customer_priority: str | None = None) -> DataFrame:
        c = self.outcomes().filter(F.col("cause").isNull())
        prio = self.t.fg_plan.select("item_number", "product_priority")
        c = c.join(prio, "item_number", "left")
        return c.select(
            F.col("item_number").alias("finished_good"),
            "description",
            F.lit("0").alias("customer"),
            F.lit(0).cast("long").alias("formula"),
            F.lit(0).cast("long").alias("inventory"),
            F.coalesce(F.col("product_priority"), F.lit("0")).alias("priority_product"),
            F.lit(customer_priority if customer_priority is not None else "0").alias("priority"),
            minus_days("planned_end", self.cfg.raw_material_lead_days).alias("raw_material_date"),
            F.col("pounds").alias("demand_pounds"),
            F.col("planned_end").alias("due_date"),
            F.col("plant").alias("location"),
            F.lit("missing").alias("purchase_order"),
            F.lit("missing").alias("sales_order"),
            F.col("planned_end").alias("original_due_date"),
            F.lit(self.cfg.entity).alias("entity"),
            F.col("work_order_number").alias("work_order"),
            F.col("work_center").alias("packline"),
            process_date_col(process_date).alias("process_date"),
            "facility",
        )

    def rejected(self, process_date=None) -> DataFrame:
        lines = self.recipes.select(
            F.col("finished_good").alias("_good"), F.col("component_formula").alias("_component"), "blend_percentage")
        whole = F.col("cause") == CAUSE_NOT_IN_BREAKOUT
        rows = self.outcomes().filter(F.col("cause").isNotNull()).join(
            lines, F.col("item_number") == F.col("_good"), "left")
        return rows.withColumn(
            "item_number_int", F.when(whole, F.lit("0")).otherwise(F.col("_component"))).withColumn(
            "rejected_pounds", F.when(whole, F.col("pounds")).otherwise(F.col("pounds") * F.col("blend_percentage"))).select(
            F.col("item_number").alias("item_number_fg"),
            F.col("work_order_number").alias("work_order"),
            "cause",
            "item_number_int",
            F.col("rejected_pounds").cast("double").alias("rejected_pounds"),
            process_date_col(process_date).alias("process_date"),
            F.lit(1).cast("long").alias("run"),
        )


def shared_checks(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DemandCheck:
    """Demand checks for plans that use them several times: the item master and the recipes are computed now, once."""
    collapse_master(t)
    return DemandCheck(t, cfg, recipes=computed_once(blend_recipes(t, cfg), "recipes"))


def accepted_demand(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None,
                    customer_priority: str | None = None) -> DataFrame:
    """Finished-good work orders that pass all three feasibility checks, in pounds."""
    return DemandCheck(t, cfg).accepted(process_date, customer_priority)


def rejected_demand(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None) -> DataFrame:
    """Demand failing a feasibility check: first failing cause, pounds split by component."""
    return DemandCheck(t, cfg).rejected(process_date)


def demand_control_total(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: accepted pounds overall, accepted rows, rejected orders and pounds."""
    chk = DemandCheck(t, cfg).shared()
    acc = chk.accepted()
    rej = chk.rejected()
    total = round_even(F.coalesce(F.sum("demand_pounds"), F.lit(0.0)), 2)
    rej_stats = rej.agg(
        F.count_distinct("work_order").alias("rejected_orders"),
        F.coalesce(F.sum("rejected_pounds"), F.lit(0.0)).alias("rejected_pounds"),
    )
    head = acc.agg(total.alias("total_demand"), F.count(F.lit(1)).alias("accepted_rows"))
    return head.select(
        "total_demand",
        F.format_number("total_demand", 2).alias("total_text"),
        "accepted_rows",
        rej_stats.select("rejected_orders").scalar().alias("rejected_orders"),
        rej_stats.select("rejected_pounds").scalar().alias("rejected_pounds"),
    )


def weekly_demand(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted demand pounds per due week (weeks start on Monday)."""
    acc = accepted_demand(t, cfg)
    return acc.groupBy(week_start("due_date").alias("week_start")).agg(F.sum("demand_pounds").alias("demand_pounds"))


def demand_by_plant_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted demand pounds and orders per packing plant and due week."""
    acc = accepted_demand(t, cfg)
    return acc.groupBy("location", week_start("due_date").alias("week_start")).agg(
        F.sum("demand_pounds").alias("pounds"), F.count_distinct("work_order").alias("orders")
    )


def rejected_pounds_by_cause(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rejection cause: affected orders, finished goods and rejected pounds."""
    rej = rejected_demand(t, cfg)
    return rej.groupBy("cause").agg(
        F.count_distinct("work_order").alias("orders"),
        F.count_distinct("item_number_fg").alias("finished_goods"),
        F.sum("rejected_pounds").alias("rejected_pounds"),
    )


def _accepted_component_pounds(chk: DemandCheck) -> DataFrame:
    """Accepted order rows joined to their recipe lines, with the component pounds."""
    acc = chk.accepted().select("finished_good", "facility", "work_order", "demand_pounds", "raw_material_date")
    lines = chk.recipes.select("finished_good", "component_formula", "blend_percentage")
    return acc.join(lines, "finished_good", "inner").withColumn(
        "pounds", F.col("demand_pounds") * F.col("blend_percentage")
    )


def component_demand_by_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, chk: DemandCheck | None = None) -> DataFrame:
    """Pounds of each intermediate needed per facility and raw-material week."""
    df = _accepted_component_pounds(chk or DemandCheck(t, cfg))
    return df.groupBy("component_formula", "facility", week_start("raw_material_date").alias("week_start")).agg(
        F.coalesce(F.sum("pounds"), F.lit(0.0)).alias("pounds"),
        F.count_distinct("work_order").alias("orders"),
    )


def component_availability_by_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per intermediate component and facility: pounds needed by accepted demand in each
    raw-material week, the running total up to that week, and the status-A stock on hand.

    ``short`` marks weeks whose running need exceeds the stock, and ``first_short_week`` is
    the earliest such week of the pair (NULL when the stock covers every dated week). Weeks
    start on Monday; demand without a raw-material date forms a last, NULL week. Only pairs with
    demand appear; a pair without stock has 0 pounds of stock. The running total is a window per
    (component, facility) over weekly totals, so a window group holds one row per week of the
    horizon however many orders fall in it.
    """
    chk = DemandCheck(t, cfg)
    weekly = _accepted_component_pounds(chk).groupBy(
        "component_formula", "facility", week_start("raw_material_date").alias("week_start")
    ).agg(F.coalesce(F.sum("pounds"), F.lit(0.0)).alias("pounds"))
    stock = stock_pounds(t.inventory, t.work_centers, chk.attrs)
    pair = ["component_formula", "facility"]
    running = Window.partitionBy(*pair).orderBy(F.col("week_start").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    df = weekly.join(stock, pair, "left").select(
        *pair, "week_start", "pounds", F.sum("pounds").over(running).alias("cumulative_pounds"),
        F.coalesce(F.col("actual"), F.lit(0.0)).alias("stock_pounds"),
    )
    short = F.col("cumulative_pounds") > F.col("stock_pounds")
    return df.select(
        *pair, "week_start", "pounds", "cumulative_pounds", "stock_pounds",
        (F.col("stock_pounds") - F.col("cumulative_pounds")).alias("remaining_pounds"), short.alias("short"),
        F.min(F.when(short, F.col("week_start"))).over(Window.partitionBy(*pair)).alias("first_short_week"),
    )


def component_where_used(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per intermediate component: finished goods using it, accepted pounds, extrusion rate."""
    chk = DemandCheck(t, cfg)
    acc = chk.accepted().groupBy("finished_good").agg(F.sum("demand_pounds").alias("_fg_pounds"))
    lines = chk.recipes.select("finished_good", "component_formula", "blend_percentage")
    used = lines.join(acc, "finished_good", "left").groupBy("component_formula").agg(
        F.count_distinct("finished_good").alias("finished_goods"),
        F.coalesce(F.sum(F.col("_fg_pounds") * F.col("blend_percentage")), F.lit(0.0)).alias("accepted_pounds"),
    )
    rated = chk.extrusion.select("component_formula").distinct().withColumn("has_extrusion_rate", F.lit(True))
    return used.join(rated, "component_formula", "left").select(
        "component_formula", "finished_goods", "accepted_pounds",
        F.coalesce(F.col("has_extrusion_rate"), F.lit(False)).alias("has_extrusion_rate"),
    )


# ---------------------------------------------------------------------------------------------
# Bulk inventory


def inventory_positions(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, chk: DemandCheck | None = None,
                        accepted: DataFrame | None = None) -> DataFrame:
    """Per (component, facility): stock pounds on hand (``actual``) and pounds needed by accepted
    demand for buyable components (``needed``); a missing side is 0."""
    chk = DemandCheck(t, cfg) if chk is None else chk
    actual = stock_pounds(t.inventory, t.work_centers, chk.attrs)
    accepted = chk.accepted() if accepted is None else accepted
    acc = accepted.groupBy("finished_good", "facility").agg(F.sum("demand_pounds").alias("_pounds"))
    lines = chk.recipes.select("finished_good", "component_formula", "blend_percentage")
    need = acc.join(lines, "finished_good", "inner").withColumn("_need", F.col("_pounds") * F.col("blend_percentage"))
    buyable = t.item_facility.filter(F.col("item_status") == "1").select(
        F.col("item_number").alias("component_formula"), F.col("item_facility").alias("facility"), "buyable"
    )
    need = need.join(buyable, ["component_formula", "facility"], "inner").filter(F.col("buyable") == "2")
    needed = need.groupBy("component_formula", "facility").agg(F.coalesce(F.sum("_need"), F.lit(0.0)).alias("needed"))
    return actual.join(needed, ["component_formula", "facility"], "full").select(
        "component_formula", "facility",
        F.coalesce(F.col("actual"), F.lit(0.0)).alias("actual"),
        F.coalesce(F.col("needed"), F.lit(0.0)).alias("needed"),
    )


def stock_pounds(inventory: DataFrame, work_centers: DataFrame, attrs: DataFrame) -> DataFrame:
    """Status-A stock pounds per intermediate and modelled facility (NULL stock skipped)."""
    facilities = work_centers.select("facility").filter(F.col("facility").isNotNull()).distinct()
    items = attrs.filter((F.col("category_code") == "INT") & F.col("item_weight").isNotNull()).select(
        "item_number", "item_weight"
    )
    inv = inventory.filter(F.col("item_status") == "A").join(facilities, "facility", "left_semi")
    inv = inv.join(items, "item_number", "inner")
    return inv.groupBy(F.col("item_number").alias("component_formula"), "facility").agg(
        F.coalesce(F.sum(F.col("stock_quantity") * F.col("item_weight")), F.lit(0.0)).alias("actual")
    )


def bulk_inventory(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, chk: DemandCheck | None = None,
                   accepted: DataFrame | None = None) -> DataFrame:
    """Bulk stock per component and facility, topped up to what accepted demand needs."""
    pos = inventory_positions(t, cfg, chk, accepted)
    return pos.select("component_formula", "facility", F.greatest("actual", "needed").alias("quantity"))


def inventory_shortfall(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs where needed pounds exceed stock on hand, with the gap."""
    pos = inventory_positions(t, cfg)
    return pos.filter(F.col("needed") > F.col("actual")).select(
        "component_formula", "facility", "actual", "needed", (F.col("needed") - F.col("actual")).alias("shortfall")
    )


# ---------------------------------------------------------------------------------------------
# Open work orders


def _open_rows(t: Tables, master: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    o = (t.work_orders if orders is None else orders).filter(F.col("order_status") == "1")
    o = o.join(master.select("item_number", "category_code", "item_weight"), "item_number", "inner")
    return o.filter(
        ((F.col("category_code") == "INT") & (F.col("operation") == "20"))
        | ((F.col("category_code") == "FG") & (F.col("operation") == "10"))
    )


def _order_out(df: DataFrame, demand: Column, run: Column, process_date, with_qty: bool = True) -> DataFrame:
    names = [c for c in ORDER_COLS if with_qty or c not in ("planned_qty", "completed_qty")]
    cols = [F.to_date(c).alias(c) if c in ("planned_start", "planned_end") else F.col(c) for c in names]
    return df.select(*cols, "category_code", demand.alias("demand"), run.alias("run"),
                     process_date_col(process_date).alias("process_date"))


def open_work_orders(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None,
                     orders: DataFrame | None = None) -> DataFrame:
    """Remaining quantity of each open order operation at refresh time (units for intermediates,
    pounds for finished goods), rounded to 1 place; fully done orders are dropped. ``orders`` replaces
    the work order table."""
    o = _open_rows(t, item_attributes(t), orders)
    rem = F.col("planned_qty") - F.col("completed_qty")
    demand = F.when(F.col("category_code") == "FG", rem * F.col("item_weight")).otherwise(rem)
    o = o.withColumn("_d", demand).filter(F.col("_d") > 0)
    return _order_out(o, round_even("_d", 1), F.lit(cfg.refresh_run), process_date)


def open_work_orders_published(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None,
                               run: str | None = None) -> DataFrame:
    """Open order demand as published with schedule results: whole units or pounds, stamped with
    the schedule's run."""
    o = _open_rows(t, item_attributes(t))
    rem = F.col("planned_qty") - F.col("completed_qty")
    demand = truncate(F.when(F.col("category_code") == "FG", rem * F.col("item_weight")).otherwise(rem))
    o = o.withColumn("_d", demand).filter(F.col("_d") > 0)
    return _order_out(o, F.col("_d"), run_col(t, run), process_date)


def open_work_orders_all_lines(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None,
                               run: str | None = None) -> DataFrame:
    """Open order demand against every item-master row of the item, completed orders kept at 0."""
    o = _open_rows(t, t.item_master)
    rem = truncate("planned_qty") - truncate("completed_qty")
    demand = truncate(F.when(F.col("category_code") == "FG", rem * F.col("item_weight")).otherwise(rem))
    demand = F.when(demand < 0, F.lit(0).cast("long")).otherwise(demand)
    return _order_out(o, demand, run_col(t, run), process_date, with_qty=False)


def open_order_aging(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open order demand per category and planned-end week."""
    o = open_work_orders(t, cfg)
    return o.groupBy("category_code", week_start("planned_end").alias("week_start")).agg(
        F.count_distinct("work_order_number").alias("orders"), F.sum("demand").alias("demand")
    )


def orders_unknown_work_center(t: Tables) -> DataFrame:
    """Order rows whose work center is missing or not modelled (they fail the packing check)."""
    known = t.work_centers.select("work_center").filter(F.col("work_center").isNotNull())
    o = t.work_orders
    return o.join(known, "work_center", "left_anti").select(*ORDER_COLS)


def plan_vs_packing_schedule(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, run: str = "1") -> DataFrame:
    """Accepted pounds versus pounds the packing schedule attains, per finished good."""
    acc = accepted_demand(t, cfg).groupBy(F.col("finished_good").alias("item_number")).agg(
        F.sum("demand_pounds").alias("accepted")
    )
    sched = (
        t.schedule_sku.filter((F.col("run") == run) & (F.col("sku") != "0"))
        .groupBy(F.col("sku").alias("item_number"))
        .agg(F.coalesce(F.sum("demand_attained_pounds"), F.lit(0.0)).alias("scheduled"))
    )
    j = acc.join(sched, "item_number", "full").select(
        "item_number",
        F.coalesce(F.col("accepted"), F.lit(0.0)).alias("accepted"),
        F.coalesce(F.col("scheduled"), F.lit(0.0)).alias("scheduled"),
    )
    return j.withColumn("gap", F.col("accepted") - F.col("scheduled"))


# ---------------------------------------------------------------------------------------------
# Entry points over a folder of tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def item_attributes_at(spark: SparkSession, root: str) -> DataFrame:
    return item_attributes(_t(spark, root))


def item_key_violations_at(spark: SparkSession, root: str) -> DataFrame:
    return item_key_violations(_t(spark, root))


def blend_recipes_at(spark: SparkSession, root: str) -> DataFrame:
    return blend_recipes(_t(spark, root))


def blend_recipes_weight_override_at(spark: SparkSession, root: str) -> DataFrame:
    return blend_recipes(_t(spark, root), weight_override=True)


def fg_facility_choice_at(spark: SparkSession, root: str) -> DataFrame:
    return fg_facility_choice(_t(spark, root))


def recipe_share_check_at(spark: SparkSession, root: str) -> DataFrame:
    return recipe_share_check(_t(spark, root))


def packing_rates_at(spark: SparkSession, root: str) -> DataFrame:
    return packing_rates(_t(spark, root))


def extrusion_rates_at(spark: SparkSession, root: str) -> DataFrame:
    return extrusion_rates(_t(spark, root))


def accepted_demand_at(spark: SparkSession, root: str) -> DataFrame:
    return accepted_demand(_t(spark, root))


def rejected_demand_at(spark: SparkSession, root: str) -> DataFrame:
    return rejected_demand(_t(spark, root))


def demand_control_total_at(spark: SparkSession, root: str) -> DataFrame:
    return demand_control_total(_t(spark, root))


def weekly_demand_at(spark: SparkSession, root: str) -> DataFrame:
    return weekly_demand(_t(spark, root))


def demand_by_plant_week_at(spark: SparkSession, root: str) -> DataFrame:
    return demand_by_plant_week(_t(spark, root))


def rejected_pounds_by_cause_at(spark: SparkSession, root: str) -> DataFrame:
    return rejected_pounds_by_cause(_t(spark, root))


def component_demand_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return component_demand_by_week(_t(spark, root))


def component_where_used_at(spark: SparkSession, root: str) -> DataFrame:
    return component_where_used(_t(spark, root))


def bulk_inventory_at(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bulk_inventory(t, chk=shared_checks(t))


def inventory_shortfall_at(spark: SparkSession, root: str) -> DataFrame:
    return inventory_shortfall(_t(spark, root))


def open_work_orders_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace today's slice of open orders stored at ``out`` (a new shared folder by default) and read it back."""
    return replace_slices(open_work_orders(_t(spark, root)), out or scratch_path(spark, "open_work_orders"))


def open_work_orders_published_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace today's slice of published open orders stored at ``out`` and read it back."""
    return replace_slices(open_work_orders_published(_t(spark, root)), out or scratch_path(spark, "open_orders_published"))


def open_work_orders_all_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return open_work_orders_all_lines(_t(spark, root))


def open_order_aging_at(spark: SparkSession, root: str) -> DataFrame:
    return open_order_aging(_t(spark, root))


def orders_unknown_work_center_at(spark: SparkSession, root: str) -> DataFrame:
    return orders_unknown_work_center(_t(spark, root))


def plan_vs_packing_schedule_at(spark: SparkSession, root: str) -> DataFrame:
    return plan_vs_packing_schedule(_t(spark, root))


def component_availability_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return component_availability_by_week(_t(spark, root))


def packing_rates_weight_override_at(spark: SparkSession, root: str) -> DataFrame:
    return packing_rates(_t(spark, root), weight_override=True)


def routing_rate_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    return routing_rate_rejects(_t(spark, root))
