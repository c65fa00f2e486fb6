"""The two scheduled jobs: refresh the scheduler's inputs, and publish its results.

Either runs over tables that are in place, or brings its own: a refresh from delivered extracts and planner files, a
publish from queries to a relational database, whose report tables it updates.

Both build lazy plans and write each result once. Results that later steps reuse (item
attributes, recipes, rates, accepted demand) are written first and read back from the store,
which cuts the lineage, keeps a lost executor from recomputing the whole chain, and lets every
later plan start from a compact Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CONFIG, PlanningConfig
from plantline.plans import planning as plan
from plantline.plans import reporting as rep
from plantline.session import scratch_path
from plantline.sources.files import read_csv_table, read_json_table
from plantline.sources.jdbc import read_db_query, replace_db_slices
from plantline.sources.stores import (
    append_refresh_log,
    computed_once,
    latest_refresh,
    read_table_at,
    refresh_log_entry,
    replace_slices,
    replace_table,
)
from plantline.tables import Tables

#: The column that holds a refresh table's pounds.
REFRESH_POUNDS = {"accepted_demand": "demand_pounds", "rejected_demand": "rejected_pounds", "bulk_inventory": "quantity",
                  "open_work_orders": "demand", "refresh_log": "total_demand"}

ERP_EXTRACTS = ("item_master", "bom", "item_facility", "routing", "work_orders", "inventory")
PLANNER_FILES = ("work_centers", "bulk_codes", "fg_plan")

#: The queries by which a publish reads its inputs. The extrusion schedule is read in ranges of its number.
PUBLISH_QUERIES = {name: f"SELECT * FROM {name}" for name in (
    "schedule_bulk", "schedule_sku", "unpacked_backlog", *ERP_EXTRACTS, *PLANNER_FILES)}
PUBLISH_RANGES = {"schedule_bulk": '"src_ord"', "schedule_sku": '"machines_sequences"', "item_master": '"src_ord"', "bom": '"src_ord"',
                  "item_facility": '"src_ord"'}


def _store(df: DataFrame, out: str, name: str) -> DataFrame:
    path = f"{out.rstrip('/')}/{name}"
    replace_table(df, path)
    return read_table_at(df.sparkSession, path)


def _summary(stored: Mapping[str, DataFrame], process_date: dt.date | None = None) -> DataFrame:
    rows = None
    for name, df in stored.items():
        d = df
        if process_date is not None and "process_date" in df.columns:
            d = df.filter(F.col("process_date") == F.lit(process_date))
        r = d.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def refresh_tables(t: Tables, out: str, process_date: dt.date, refresh_time: dt.datetime,
                   cfg: PlanningConfig = DEFAULT_CONFIG, log_path: str | None = None) -> dict[str, DataFrame]:
    """Build and store recipes, rates, accepted and rejected demand, bulk inventory and open
    orders under ``out``; append the refresh log. Returns the stored tables by name."""
    attrs = plan.item_attributes(plan.collapse_master(t))
    recipes = _store(plan.blend_recipes(t, cfg, attrs=attrs), out, "blend_recipes")
    packing = _store(plan.packing_rates(t, cfg, attrs), out, "packing_rates")
    extrusion = _store(plan.extrusion_rates(t, cfg, attrs), out, "extrusion_rates")
    chk = plan.DemandCheck(t, cfg, attrs=attrs, recipes=recipes, extrusion=extrusion, packing=packing).shared()
    accepted = _store(chk.accepted(process_date), out, "accepted_demand")
    rejected = _store(chk.rejected(process_date), out, "rejected_demand")
    bulk = _store(plan.bulk_inventory(t, cfg, chk, accepted), out, "bulk_inventory")
    open_orders = replace_slices(plan.open_work_orders(t, cfg, process_date), f"{out.rstrip('/')}/open_work_orders",
                                 clear=[(process_date, cfg.refresh_run)])
    log_path = log_path or f"{out.rstrip('/')}/refresh_log"
    append_refresh_log(refresh_log_entry(accepted, refresh_time), log_path)
    return {
        "blend_recipes": recipes, "packing_rates": packing, "extrusion_rates": extrusion,
        "accepted_demand": accepted, "rejected_demand": rejected, "bulk_inventory": bulk,
        "open_work_orders": open_orders, "refresh_log": latest_refresh(t.spark, log_path),
    }


def refresh(t: Tables, out: str, process_date: dt.date, refresh_time: dt.datetime,
            cfg: PlanningConfig = DEFAULT_CONFIG, log_path: str | None = None) -> DataFrame:
    """Refresh the planning tables under ``out`` (:func:`refresh_tables`). Returns rows stored per table."""
    return _summary(refresh_tables(t, out, process_date, refresh_time, cfg, log_path), process_date)


def load_extracts(spark: SparkSession, extracts: Mapping[str, str], planner_files: Mapping[str, str], out: str) -> Tables:
    """Load delivered files, keeping a typed copy of each extract as ``out/raw_<table>``.

    ``extracts`` and ``planner_files`` map table names to JSON and CSV paths. Every file is parsed once and whole, also the
    columns that no plan uses, so a value that doesn't fit its declared type fails the load before anything is built on it.
    """
    raw = {name: _store(read_json_table(spark, path, name), out, f"raw_{name}") for name, path in extracts.items()}
    typed = {name: computed_once(read_csv_table(spark, path, name), name) for name, path in planner_files.items()}
    return Tables(spark, out, loaded=raw | typed)


def refresh_from_extracts(spark: SparkSession, extracts: Mapping[str, str], planner_files: Mapping[str, str], out: str,
                          refresh_time: dt.datetime, cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole refresh from delivered files: load them, keep raw copies, build and store every planning table, log it.

    Returns ``table_name``, ``rows`` and ``pounds`` (NULL for tables without any) of each stored table.
    """
    t = load_extracts(spark, extracts, planner_files, out)
    stored = {f"raw_{name}": t.table(name) for name in extracts} | refresh_tables(t, out, refresh_time.date(), refresh_time, cfg)
    summary = None
    for name, df in stored.items():
        column = REFRESH_POUNDS.get(name)
        pounds = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        row = df.agg(F.count("*").alias("rows"), pounds.cast("double").alias("pounds")).select(F.lit(name).alias("table_name"), "rows", "pounds")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def publish_tables(t: Tables, save: Callable[[str, DataFrame, str], DataFrame], process_date: dt.date, run: str | None = None,
                   cfg: PlanningConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Build published open orders, unified and per-day facts and assigned campaigns.

    ``save`` stores a table's slices (name, rows, run) and returns the rows stored, which later tables start from.
    """
    if run is None:
        run = t.schedule_bulk.select(F.min_by("run", "src_ord")).first()[0]
    chk = plan.shared_checks(t, cfg)
    orders = save("open_work_orders_published", plan.open_work_orders_published(t, cfg, process_date, run), run)
    unified = save("unified_facts", rep.unified_facts(t, cfg, process_date, run, chk), run)
    daily = rep.split_by_day(
        unified.withColumn("_s", rep.at_hour("starting_date", "starting_hour"))
        .withColumn("_e", rep.at_hour("ending_date", "ending_hour")),
        "_s", "_e").select(*rep.UNIFIED_COLS)
    daily = save("daily_facts", daily, run)
    camps = computed_once(rep.campaigns(t, cfg, process_date, run, chk), "campaigns")
    assigned = save("assigned_campaigns", rep.assign_work_orders(camps, orders, cfg), run)
    return {"open_work_orders_published": orders, "unified_facts": unified, "daily_facts": daily, "assigned_campaigns": assigned}


def publish(t: Tables, out: str, process_date: dt.date, run: str | None = None,
            cfg: PlanningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the report tables and replace their (process date, run) slices under ``out``. Returns rows
    stored per table for the date."""
    def save(name: str, df: DataFrame, run: str) -> DataFrame:
        return replace_slices(df, f"{out.rstrip('/')}/{name}", clear=[(process_date, run)])

    return _summary(publish_tables(t, save, process_date, run, cfg), process_date)


def publish_to_database(spark: SparkSession, options: Mapping[str, str], process_date: dt.date,
                        queries: Mapping[str, str] | None = None, cfg: PlanningConfig = DEFAULT_CONFIG) -> None:
    """The whole publish job against a relational database, given by its JDBC ``options``.

    Reads every input once by its query (:data:`PUBLISH_QUERIES` unless given), builds the report tables and replaces their
    (process date, run) slices in the database's tables of the same names. The schedule's own slice is cleared even if a
    result has no row for it; other slices stay. Publishing again changes nothing. A table that can't be stored fails the job.
    """
    loaded = {name: computed_once(read_db_query(spark, options, sql, name, PUBLISH_RANGES.get(name)), name)
              for name, sql in (queries or PUBLISH_QUERIES).items()}

    def save(name: str, df: DataFrame, run: str) -> DataFrame:
        rows = computed_once(df, name)
        replace_db_slices(rows, options, name, clear=[(process_date, run)])
        return rows

    publish_tables(Tables(spark, "", loaded=loaded), save, process_date, cfg=cfg)


def refresh_planning_inputs_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the refresh job over the tables in ``root``, storing results under ``out``."""
    out = out or scratch_path(spark, "refresh")
    now = dt.datetime.now().replace(microsecond=0)
    return refresh(Tables(spark, root), out, now.date(), now)


def publish_schedule_results_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the publish job over the tables in ``root``, storing results under ``out``."""
    out = out or scratch_path(spark, "publish")
    return publish(Tables(spark, root), out, dt.date.today())
