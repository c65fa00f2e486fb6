"""Post-schedule report tables: cleaned facts, per-day facts, campaigns and their work orders.

The scheduler writes an extrusion schedule, a packing schedule and a backlog of unpacked
orders. These functions turn them into report facts, cut scheduled intervals at midnight,
merge consecutive extrusion rows into campaigns and match each campaign to the open work order
nearest in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.functions.exprs import (
    recode,
    round_even,
    seconds_between,
    text_date,
    tolerance_label,
    truncate,
    week_label,
    week_start,
)
from plantline.operators.intervals import apportion_by_day, cut_at_periods, split_by_day
from plantline.operators.ordered import collapse_runs, label_runs, nearest_match, next_in_order
from plantline.operators.sets import fill_report_nulls, replace_text, union_aligned
from plantline.plans.planning import (
    DemandCheck,
    blend_recipes,
    bulk_inventory,
    item_attributes,
    open_work_orders_published,
    process_date_col,
    run_col,
    shared_checks,
    stock_pounds,
)
from plantline.session import scratch_path
from plantline.sources.stores import computed_once, replace_slices
from plantline.tables import Tables

EXTRUSION_COLS = (
    "run", "work_center", "work_center_code", "facility", "facility_code", "item_number", "sequence",
    "starting_date", "starting_hour", "ending_date", "ending_hour", "original_due_date", "demand",
    "production", "shrinkage", "co_time", "hours", "waiting_time", "item_ref", "work_order_ref",
    "purchase_order", "sales_order", "category_code", "process_date",
)

PACKING_COLS = (
    "run", "work_center", "work_center_code", "facility", "facility_code", "item_number", "diet", "sequence",
    "starting_date", "starting_hour", "ending_date", "ending_hour", "original_due_date", "demand",
    "production", "bags_demand", "bags_production", "inventory", "hours", "work_order", "purchase_order",
    "sales_order", "category_code", "process_date",
)

UNIFIED_COLS = (
    "run", "work_center", "work_center_code", "facility", "facility_code", "item_number", "diet", "sequence",
    "starting_date", "starting_hour", "ending_date", "ending_hour", "original_due_date", "demand",
    "production", "bags_demand", "bags_production", "inventory", "unpacked_amount", "shrinkage", "co_time",
    "hours", "waiting_time", "item_ref", "work_order_ref", "work_order", "purchase_order", "sales_order",
    "category_code", "process_date",
)

CAMPAIGN_COLS = (
    "run", "work_center", "sequence", "item_number", "purchase_order", "starting_date", "starting_hour",
    "ending_date", "ending_hour", "process_date", "facility", "work_center_code", "facility_code",
    "inventory", "work_order_ref", "demand", "production", "hours",
)

# Fields a campaign takes from its first and from its last row.
FIRST_ROW_FIELDS = ("item_number", "sequence", "purchase_order", "starting_date", "starting_hour", "process_date",
                    "facility", "work_center_code", "facility_code", "work_order_ref")
LAST_ROW_FIELDS = ("ending_date", "ending_hour")

_HHMMSS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def at_hour(date_col: str, hour_col: str):
    """Timestamp of a date at an ``HH:mm:ss`` text; NULL when either part is missing or invalid."""
    h = F.col(hour_col)
    hours, minutes, seconds = (F.substring(h, at, 2).try_cast("int") for at in (1, 4, 7))
    return F.when(F.col(date_col).isNotNull() & h.rlike(_HHMMSS),
                  F.col(date_col).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes, seconds))


# ---------------------------------------------------------------------------------------------
# Facts


def extrusion_rows(t: Tables, process_date=None, keep_src_ord: bool = False) -> DataFrame:
    """The extrusion schedule in report shape (``extrusion_facts``), optionally with src_ord."""
    return clean_extrusion(t.schedule_bulk, process_date, keep_src_ord)


def clean_extrusion(s: DataFrame, process_date=None, keep_src_ord: bool = False) -> DataFrame:
    """Row-by-row cleaning of extrusion schedule rows into report shape (works on streams too)."""
    cols = [
        F.col("run"), F.col("machine").alias("work_center"), F.col("machine_code").alias("work_center_code"),
        F.col("facility"), F.col("facility_code"), F.col("bulk_code").alias("item_number"),
        F.col("extruder_sequence").alias("sequence"),
        text_date("starting").alias("starting_date"), F.col("starting_hour"),
        text_date("ending").alias("ending_date"), F.col("ending_hour"),
        text_date("original_due_date").alias("original_due_date"),
        truncate("prod_planned").alias("demand"), truncate("prod_att").alias("production"),
        round_even("shrinkage", 1).alias("shrinkage"), round_even("last_change_over", 1).alias("co_time"),
        round_even("hours", 1).alias("hours"), round_even("stuck_time", 1).alias("waiting_time"),
        F.col("fg_assigned").alias("item_ref"), F.col("work_order").alias("work_order_ref"),
        F.col("purchase_order"), F.col("sales_order"), F.lit("INT").alias("category_code"),
        process_date_col(process_date).alias("process_date"),
    ]
    if keep_src_ord:
        cols.append(F.col("src_ord"))
    return fill_report_nulls(s.select(*cols))


def extrusion_facts(t: Tables, process_date=None) -> DataFrame:
    """Clean the extrusion schedule: renamed columns, typed dates, truncated pounds, rounded hours."""
    return extrusion_rows(t, process_date)


def packing_facts(t: Tables, process_date=None, run: str | None = None) -> DataFrame:
    """Clean the packing schedule, stamped with the extrusion schedule's run."""
    return packing_rows(t, run_col(t, run), process_date)


def packing_rows(t: Tables, run: str | Column = "run", process_date=None) -> DataFrame:
    """The packing schedule in report shape. ``run`` is each row's own run unless another is given."""
    s = t.schedule_sku
    df = s.select(
        (F.col(run) if isinstance(run, str) else run).alias("run"), F.col("machine").alias("work_center"),
        F.col("machine_code").alias("work_center_code"), F.col("facility"), F.col("facility_code"),
        F.col("sku").alias("item_number"), F.col("formula").alias("diet"),
        F.col("machines_sequences").alias("sequence"),
        text_date("starting_date").alias("starting_date"), F.col("starting_hour"),
        text_date("ending_date").alias("ending_date"), F.col("ending_hour"),
        text_date("original_due_date").alias("original_due_date"),
        truncate("production_demand_pounds").alias("demand"), truncate("demand_attained_pounds").alias("production"),
        truncate("order_demand_bags").alias("bags_demand"), truncate("demand_attained_bags").alias("bags_production"),
        truncate("inventory_demand_pounds").alias("inventory"), round_even("hours", 1).alias("hours"),
        F.col("work_order"), F.col("purchase_order"), F.col("sales_order"), F.lit("FG").alias("category_code"),
        process_date_col(process_date).alias("process_date"),
    )
    return fill_report_nulls(df)


def inventory_facts(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None, run: str | None = None,
                    chk: DemandCheck | None = None) -> DataFrame:
    """Bulk inventory in report shape, with facility names and whole pounds."""
    inv = bulk_inventory(t, cfg, chk)
    df = inv.select(
        F.col("component_formula").alias("item_number"),
        F.col("facility").alias("facility_code"),
        F.coalesce(recode("facility", cfg.facility_names), F.lit("0")).cast("string").alias("facility"),
        truncate("quantity").alias("inventory"),
        F.lit("Inventory").alias("category_code"),
        run_col(t, run).alias("run"),
        process_date_col(process_date).alias("process_date"),
    )
    return replace_text(df, "missing", "0")


def backlog_facts(t: Tables, process_date=None, run: str | None = None) -> DataFrame:
    """The unpacked-order backlog in report shape (the text 'missing' is kept)."""
    b = t.unpacked_backlog
    df = b.select(
        F.col("finished_good").alias("item_number"),
        text_date("due_date").alias("original_due_date"),
        F.col("location").alias("facility"),
        F.col("amount_unpacked").alias("unpacked_amount"),
        F.col("work_order"), F.col("purchase_order"),
        run_col(t, run).alias("run"),
        F.lit("Unpacked").alias("category_code"),
        process_date_col(process_date).alias("process_date"),
    )
    return fill_report_nulls(df, replace_missing=False)


def unified_facts(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None, run: str | None = None,
                  chk: DemandCheck | None = None) -> DataFrame:
    """Packing, extrusion, inventory and backlog facts stacked by name, placeholders dropped."""
    stacked = union_aligned(
        packing_facts(t, process_date, run),
        extrusion_facts(t, process_date),
        inventory_facts(t, cfg, process_date, run, chk),
        backlog_facts(t, process_date, run),
    )
    filled = fill_report_nulls(stacked, replace_missing=False).filter(F.col("item_number") != "0")
    return replace_text(filled, "missing", "0").select(*UNIFIED_COLS)


def daily_facts(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None, run: str | None = None,
                chk: DemandCheck | None = None) -> DataFrame:
    """Unified facts with each scheduled interval cut at midnight, one row per day touched.

    Only hours add up across a row's pieces; production and demand repeat on every piece.
    """
    u = unified_facts(t, cfg, process_date, run, chk)
    u = u.withColumn("_s", at_hour("starting_date", "starting_hour")).withColumn("_e", at_hour("ending_date", "ending_hour"))
    return split_by_day(u, "_s", "_e").select(*UNIFIED_COLS)


# ---------------------------------------------------------------------------------------------
# Campaigns


def campaigns_from_rows(rows: DataFrame, inventory: DataFrame | None, cfg: PlanningConfig = DEFAULT_CONFIG,
                        keep_first_row: bool = False) -> DataFrame:
    """Merge consecutive rows of one item per (run, work center), ordered by sequence.

    ``rows`` are extrusion facts carrying ``src_ord`` (the tie-break between equal sequences).
    ``inventory`` has (item_number, facility_code, inventory); stock is summed per key before
    the join. Pass ``None`` to leave inventory NULL. With ``keep_first_row`` a last column
    ``first_row`` holds the ``src_ord`` of the campaign's first row.
    """
    # Hours have one decimal, so their sums are exact in millionths.
    units = rows.withColumn("hours", (F.col("hours").cast("decimal(38,6)") * 1_000_000).cast("long"))
    g = collapse_runs(units, ["run", "work_center"], ["sequence", "src_ord"], "item_number", FIRST_ROW_FIELDS, LAST_ROW_FIELDS,
                      ["demand", "production", "hours"])
    g = g.select(
        "run", "work_center", *FIRST_ROW_FIELDS, *LAST_ROW_FIELDS,
        round_even("demand", 1).alias("demand"), round_even("production", 1).alias("production"),
        round_even(F.col("hours") / 1_000_000, 1).alias("hours"), F.col("run_start.src_ord").alias("first_row"),
    )
    if inventory is None:
        g = g.withColumn("inventory", F.lit(None).cast("long"))
    else:
        stock = inventory.groupBy("item_number", "facility_code").agg(F.sum("inventory").alias("inventory"))
        g = g.join(stock, ["item_number", "facility_code"], "left")
    return g.select(*CAMPAIGN_COLS, *(["first_row"] if keep_first_row else []))


def campaigns(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None, run: str | None = None,
              chk: DemandCheck | None = None) -> DataFrame:
    """Extrusion campaigns: consecutive rows of one item on a machine and run, merged."""
    rows = extrusion_rows(t, process_date, keep_src_ord=True)
    inv = inventory_facts(t, cfg, process_date, run, chk).select("item_number", "facility_code", "inventory")
    return campaigns_from_rows(rows, inv, cfg)


def assign_work_orders(camps: DataFrame, orders: DataFrame, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Match each campaign to the intermediate order of its item whose demand is nearest its
    production, and label the fit. ``orders`` are published open orders."""
    camps = camps.filter(F.col("item_number") != "0").drop("demand")
    cands = orders.filter(F.col("category_code") == "INT").select("item_number", "demand", "work_order_number")
    m = nearest_match(camps, cands, "item_number", "production", "demand", "work_order_number",
                      ["demand", "work_order_number"], out="_m", buckets=cfg.quantity_buckets)
    demand = F.coalesce(F.col("_m.demand"), F.lit(0).cast("long"))
    label = F.when(F.col("_m").isNull(), F.lit("Distant")).otherwise(
        tolerance_label("production", "_m.demand", cfg.close_band))

    def stamp(d: str, h: str):
        return F.coalesce(F.concat(F.date_format(F.col(d), "yyyy-MM-dd"), F.lit(" "), F.col(h)), F.lit("0"))

    keep = [c for c in CAMPAIGN_COLS if c != "demand"]
    return m.select(
        *keep,
        demand.cast("long").alias("demand"),
        F.coalesce(F.col("_m.work_order_number"), F.lit("0")).alias("work_order_assigned"),
        label.alias("close_distant"),
        stamp("starting_date", "starting_hour").alias("starting_time"),
        stamp("ending_date", "ending_hour").alias("ending_time"),
    )


def assigned_campaigns(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None, run: str | None = None,
                       chk: DemandCheck | None = None) -> DataFrame:
    """Campaigns matched to the open intermediate order nearest in size."""
    # Campaigns come from the largest table through ordered scans; keep one computed copy for
    # the several branches of the nearest-size match.
    camps = computed_once(campaigns(t, cfg, process_date, run, chk), "campaigns")
    orders = open_work_orders_published(t, cfg, process_date, run)
    return assign_work_orders(camps, orders, cfg)


def week_labels(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planner week label of each extrusion schedule day."""
    days = extrusion_rows(t).select("starting_date").filter(F.col("starting_date").isNotNull()).distinct()
    return days.select("starting_date", week_label("starting_date", cfg.week_offset).alias("label"))


def publish_run_comparison(t: Tables, run_a: str = "1", run_b: str = "2") -> DataFrame:
    """Attained pounds and hours per extrusion item in two runs, and the difference."""
    f = extrusion_rows(t).filter((F.col("item_number") != "0") & F.col("run").isin(run_a, run_b))
    a, b = F.col("run") == run_a, F.col("run") == run_b
    g = f.groupBy("item_number").agg(
        F.coalesce(F.sum(F.when(a, F.col("production"))), F.lit(0)).cast("long").alias("production_a"),
        F.coalesce(F.sum(F.when(b, F.col("production"))), F.lit(0)).cast("long").alias("production_b"),
        F.coalesce(F.sum(F.when(a, F.col("hours").cast("decimal(38,6)"))), F.lit(0)).cast("double").alias("hours_a"),
        F.coalesce(F.sum(F.when(b, F.col("hours").cast("decimal(38,6)"))), F.lit(0)).cast("double").alias("hours_b"),
    )
    return g.withColumn("diff_production", F.col("production_b") - F.col("production_a"))


def schedule_items_unknown(t: Tables) -> DataFrame:
    """Extrusion-schedule items that the item master does not know as intermediates."""
    s = t.schedule_bulk.filter(F.col("bulk_code").isNotNull() & (F.col("bulk_code") != "0"))
    counts = s.groupBy("bulk_code").agg(F.count(F.lit(1)).alias("rows"))
    attrs = item_attributes(t).select(F.col("item_number").alias("bulk_code"), F.col("category_code").alias("category"))
    j = counts.join(attrs, "bulk_code", "left")
    return j.filter(F.col("category").isNull() | (F.col("category") != "INT")).select("bulk_code", "category", "rows")


def work_center_daily_hours(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, process_date=None,
                            run: str | None = None) -> DataFrame:
    """Scheduled hours per work center and calendar day, from the midnight-split facts."""
    d = daily_facts(t, cfg, process_date, run)
    return daily_hours(d.filter(F.col("category_code").isin("INT", "FG")),
                       ["run", "category_code", "work_center", "starting_date"]).withColumn(
        "utilization", F.col("hours") / 24.0)


def daily_hours(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Hours and piece counts per key over day pieces with a known date."""
    return pieces.filter(F.col("starting_date").isNotNull()).groupBy(*keys).agg(
        F.sum(F.col("hours").cast("decimal(38,6)")).cast("double").alias("hours"),
        F.count(F.lit(1)).alias("pieces"),
    )


def schedule_gaps(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Idle (positive) or overlapping (negative) hours between consecutive rows of a machine."""
    rows = extrusion_rows(t, keep_src_ord=True)
    rows = rows.withColumn("_start", at_hour("starting_date", "starting_hour")).withColumn(
        "_end", at_hour("ending_date", "ending_hour"))
    nxt = next_in_order(rows, ["run", "work_center"], ["sequence", "src_ord"], ["sequence", "_start"],
                        out="_next")
    nxt = nxt.filter(F.col("_next").isNotNull())
    return nxt.select(
        "run", "work_center", "sequence",
        F.col("_next.sequence").alias("next_sequence"),
        (seconds_between(F.col("_end"), F.col("_next._start")) / 3600.0).alias("gap_hours"),
    )


def changeovers_per_machine_day(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns started per extruder and day (a proxy for changeovers)."""
    c = campaigns(t, cfg)
    return c.groupBy("run", "work_center", "starting_date").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_distinct("item_number").alias("items"),
        F.sum("production").alias("production"),
    )


def campaign_attainment(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per intermediate: campaigns, close matches, unmatched campaigns and pounds."""
    a = assigned_campaigns(t, cfg)
    return a.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count(F.when(F.col("close_distant") == "Close", 1)).alias("close"),
        F.count(F.when(F.col("work_order_assigned") == "0", 1)).alias("unmatched"),
        F.sum("production").alias("production"),
        F.sum("demand").alias("assigned_demand"),
    )


def late_campaigns(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns that end after the planned end date of the order they were matched to."""
    a = assigned_campaigns(t, cfg).filter(F.col("work_order_assigned") != "0")
    o = open_work_orders_published(t, cfg).filter(F.col("category_code") == "INT").select(
        F.col("work_order_number").alias("work_order_assigned"), "item_number", "planned_end"
    )
    j = a.join(o, ["work_order_assigned", "item_number"], "inner")
    j = j.filter(F.col("ending_date").isNotNull() & F.col("planned_end").isNotNull()
                 & (F.col("ending_date") > F.col("planned_end")))
    return j.select("run", "work_center", "sequence", "item_number", "work_order_assigned", "ending_date",
                    "planned_end", F.datediff("ending_date", "planned_end").cast("int").alias("days_late"))


def approx_items_per_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG, rsd: float = 0.02) -> DataFrame:
    """Rows and estimated distinct items scheduled per category and week (HyperLogLog++)."""
    u = unified_facts(t, cfg).filter(F.col("category_code").isin("INT", "FG") & F.col("starting_date").isNotNull())
    return u.groupBy("category_code", week_start("starting_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("item_number", rsd).alias("items"),
    )


def approx_campaign_size_quantiles(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of campaign production per intermediate."""
    c = campaigns(t, cfg).filter(F.col("item_number") != "0")
    g = c.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.percentile_approx("production", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("item_number", "campaigns", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def backlog_by_week(t: Tables) -> DataFrame:
    """Unpacked backlog per facility and due week: pounds left unpacked and orders affected.

    Rows without a due date form their own week (NULL); placeholder items are kept, since an
    order whose item is unknown still went unpacked.
    """
    b = backlog_facts(t)
    return b.groupBy("facility", week_start("original_due_date").alias("week_start")).agg(
        F.sum("unpacked_amount").alias("unpacked_pounds"),
        F.count_distinct("work_order").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
    )


def _timed_rows(rows: DataFrame) -> DataFrame:
    """Adds ``_s`` and ``_e``: the start and end timestamps of report-shape schedule rows."""
    return rows.withColumn("_s", at_hour("starting_date", "starting_hour")).withColumn(
        "_e", at_hour("ending_date", "ending_hour"))


def weekly_load(rows: DataFrame, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled hours per (run, work center) and week (Monday to Sunday) against the hours a
    week holds, from schedule rows in report shape.

    Each row's interval, start to end, is cut at Monday 00:00 and every piece's hours go to its
    week, so a run across a weekend loads both weeks. Rows with a missing or unreadable bound,
    or an end not after the start, add no hours. ``rows`` counts the schedule rows touching the
    week; ``load`` is scheduled over available hours.
    """
    timed = _timed_rows(rows).select("run", "work_center", "_s", "_e")
    pieces = cut_at_periods(timed, "_s", "_e", "week", out="week_start", seconds="_sec")
    g = pieces.groupBy("run", "work_center", "week_start").agg(
        (F.sum("_sec") / 3600.0).alias("scheduled_hours"), F.count(F.lit(1)).alias("rows"))
    avail = F.lit(float(cfg.week_hours))
    return g.select(
        "run", "work_center", "week_start", F.weekofyear("week_start").alias("iso_week"), "scheduled_hours", "rows",
        avail.alias("available_hours"), (F.col("scheduled_hours") / avail).alias("load"),
        (F.col("scheduled_hours") > avail).alias("over_capacity"),
    )


def extruder_load_by_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled hours per extruder and week against the hours a week holds (``weekly_load``)."""
    return weekly_load(extrusion_rows(t), cfg)


def packline_load_by_week(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled hours per packline and week against the hours a week holds (``weekly_load``).
    Every run counts by itself."""
    return weekly_load(packing_rows(t), cfg)


def extruder_time_by_week(t: Tables) -> DataFrame:
    """Per run, extruder and week of the start date: rows, scheduled, changeover and waiting
    hours, and planned against attained pounds, for reviewing where machine time goes.

    Rows count in the week they start (Monday to Sunday); rows without a start date form a NULL
    week. ``attainment`` is attained over planned pounds, NULL when nothing was planned. One
    grouped aggregate, combined map-side, so a busy machine costs one partial row per task.
    """
    rows = extrusion_rows(t)
    g = rows.groupBy("run", "work_center", week_start("starting_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours").alias("scheduled_hours"),
        F.sum("co_time").alias("changeover_hours"),
        F.sum("waiting_time").alias("waiting_hours"),
        F.sum("demand").alias("planned_pounds"),
        F.sum("production").alias("attained_pounds"),
    )
    return g.withColumn("attainment", F.try_divide(F.col("attained_pounds").cast("double"),
                                                   F.col("planned_pounds").cast("double")))


def campaign_daily_production(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Extrusion campaign output per calendar day, each row's pounds apportioned by its hours.

    Rows are grouped into campaigns as in ``campaigns`` (consecutive rows of one item on a
    machine and run). A row's interval is cut at midnight and its production split across the
    days in proportion to the seconds spent in each, so a campaign's daily figures add up to its
    production instead of repeating it on every day. A row with a missing or unreadable bound,
    or an end not after its start, puts all its pounds on its starting date (NULL when unknown)
    with no hours. A campaign is identified by its run, work center and first row
    (``campaign_sequence``, ``campaign_first_row``: that row's sequence and source order).
    """
    rows = extrusion_rows(t, keep_src_ord=True)
    labeled = label_runs(rows, ["run", "work_center"], ["sequence", "src_ord"], "item_number",
                         out="_start")
    timed = _timed_rows(labeled).select(
        "run", "work_center", "_start", "item_number", "starting_date", "production", "_s", "_e")
    pieces = apportion_by_day(timed, "_s", "_e", "production", "starting_date", out="day", seconds="_sec")
    g = pieces.groupBy("run", "work_center", "_start", "item_number", "day").agg(
        (F.sum("_sec") / 3600.0).alias("hours"), F.sum("production").alias("production"),
        F.count(F.lit(1)).alias("rows"))
    return g.select(
        "run", "work_center", F.col("_start.sequence").alias("campaign_sequence"),
        F.col("_start.src_ord").alias("campaign_first_row"), "item_number", "day", "hours", "production", "rows",
    )


def intermediate_daily_balance(t: Tables, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per run, intermediate and facility and day: pounds extruded against pounds the packing
    schedule consumes, with the running balance from the stock on hand.

    Extruded pounds are the extrusion rows' production and consumed pounds the packing rows'
    production times each recipe component's blend share, both split between the days a row
    touches in proportion to its hours (``apportion_by_day``; a row without a proper interval
    counts on its starting date). Rows are matched by facility code. ``balance_pounds`` is the
    status-A stock plus everything extruded minus everything consumed up to and including the
    day; ``short`` marks a negative balance and ``first_short_day`` is the pair's first such
    day. Days without a date come last. The running sums are windows per (run, intermediate,
    facility) over daily totals, so a window group holds one row per day of the horizon.
    """
    ext = _timed_rows(extrusion_rows(t)).select(
        "run", F.col("item_number").alias("component_formula"), F.col("facility_code").alias("facility"),
        "starting_date", "production", "_s", "_e")
    made = apportion_by_day(ext, "_s", "_e", "production", "starting_date", seconds="_sec").groupBy(
        "run", "component_formula", "facility", "day").agg(F.sum("production").alias("made_pounds"))

    pack = _timed_rows(packing_rows(t)).select(
        "run", F.col("item_number").alias("finished_good"), F.col("facility_code").alias("facility"),
        "starting_date", "production", "_s", "_e")
    packed = apportion_by_day(pack, "_s", "_e", "production", "starting_date", seconds="_sec").groupBy(
        "run", "finished_good", "facility", "day").agg(F.sum("production").alias("_packed"))
    attrs = item_attributes(t)
    shares = blend_recipes(t, cfg, attrs=attrs).select("finished_good", "component_formula", "blend_percentage")
    used = packed.join(shares, "finished_good", "inner").groupBy("run", "component_formula", "facility", "day").agg(
        F.coalesce(F.sum(F.col("_packed") * F.col("blend_percentage")), F.lit(0.0)).alias("used_pounds"))

    keys = ["run", "component_formula", "facility", "day"]
    # Null-safe, so that the undated pounds of both sides meet in one row.
    daily = made.join(used, [made[k].eqNullSafe(used[k]) for k in keys], "full").select(
        *[F.coalesce(made[k], used[k]).alias(k) for k in keys],
        F.coalesce(F.col("made_pounds"), F.lit(0.0)).alias("made_pounds"),
        F.coalesce(F.col("used_pounds"), F.lit(0.0)).alias("used_pounds"))
    stock = stock_pounds(t.inventory, t.work_centers, attrs).withColumnRenamed("actual", "stock_pounds")
    daily = daily.join(stock, ["component_formula", "facility"], "left").withColumn(
        "stock_pounds", F.coalesce(F.col("stock_pounds"), F.lit(0.0)))

    group = ["run", "component_formula", "facility"]
    running = Window.partitionBy(*group).orderBy(F.col("day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = F.col("stock_pounds") + F.sum(F.col("made_pounds") - F.col("used_pounds")).over(running)
    df = daily.select(*keys, "made_pounds", "used_pounds", "stock_pounds", balance.alias("balance_pounds"))
    short = F.col("balance_pounds") < 0
    return df.select(
        *keys, "made_pounds", "used_pounds", "stock_pounds", "balance_pounds", short.alias("short"),
        F.min(F.when(short, F.col("day"))).over(Window.partitionBy(*group)).alias("first_short_day"),
    )


# ---------------------------------------------------------------------------------------------
# Entry points over a folder of tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def extrusion_facts_at(spark: SparkSession, root: str) -> DataFrame:
    return extrusion_facts(_t(spark, root))


def packing_facts_at(spark: SparkSession, root: str) -> DataFrame:
    return packing_facts(_t(spark, root))


def inventory_facts_at(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory_facts(t, chk=shared_checks(t))


def backlog_facts_at(spark: SparkSession, root: str) -> DataFrame:
    return backlog_facts(_t(spark, root))


def unified_facts_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace today's slices of the table stored at ``out`` (a new shared folder by default) and read them back."""
    t = _t(spark, root)
    return replace_slices(unified_facts(t, chk=shared_checks(t)), out or scratch_path(spark, "unified_facts"))


def daily_facts_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace today's slices of the table stored at ``out`` (a new shared folder by default) and read them back."""
    t = _t(spark, root)
    return replace_slices(daily_facts(t, chk=shared_checks(t)), out or scratch_path(spark, "daily_facts"))


def campaigns_at(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return campaigns(t, chk=shared_checks(t))


def assigned_campaigns_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace today's slices of the table stored at ``out`` (a new shared folder by default) and read them back."""
    t = _t(spark, root)
    return replace_slices(assigned_campaigns(t, chk=shared_checks(t)), out or scratch_path(spark, "assigned_campaigns"))


def week_labels_at(spark: SparkSession, root: str) -> DataFrame:
    return week_labels(_t(spark, root))


def publish_run_comparison_at(spark: SparkSession, root: str) -> DataFrame:
    return publish_run_comparison(_t(spark, root))


def schedule_items_unknown_at(spark: SparkSession, root: str) -> DataFrame:
    return schedule_items_unknown(_t(spark, root))


def work_center_daily_hours_at(spark: SparkSession, root: str) -> DataFrame:
    return work_center_daily_hours(_t(spark, root))


def schedule_gaps_at(spark: SparkSession, root: str) -> DataFrame:
    return schedule_gaps(_t(spark, root))


def changeovers_per_machine_day_at(spark: SparkSession, root: str) -> DataFrame:
    return changeovers_per_machine_day(_t(spark, root))


def campaign_attainment_at(spark: SparkSession, root: str) -> DataFrame:
    return campaign_attainment(_t(spark, root))


def late_campaigns_at(spark: SparkSession, root: str) -> DataFrame:
    return late_campaigns(_t(spark, root))


def approx_items_per_week_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_items_per_week(_t(spark, root))


def approx_campaign_size_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_campaign_size_quantiles(_t(spark, root))


def backlog_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return backlog_by_week(_t(spark, root))


def extruder_load_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return extruder_load_by_week(_t(spark, root))


def packline_load_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return packline_load_by_week(_t(spark, root))


def intermediate_daily_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return intermediate_daily_balance(_t(spark, root))


def extruder_time_by_week_at(spark: SparkSession, root: str) -> DataFrame:
    return extruder_time_by_week(_t(spark, root))


def campaign_daily_production_at(spark: SparkSession, root: str) -> DataFrame:
    return campaign_daily_production(_t(spark, root))
