"""Storing results: whole-table replaces, (process date, run) slice replaces, exports,
snapshots and the refresh log.

Every write goes through Spark's writers, so it runs in parallel on executors and commits
through Spark's output committer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plantline.functions.exprs import format_total, round_even
from plantline.operators.keyed import multiset_overlap
from plantline.session import scratch_path, shared_dir
from plantline.tables import Tables

SLICE_KEYS = ("process_date", "run")


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return w


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table stored at ``path`` whole: old rows go, the new rows arrive.

    Re-running with the same input leaves the same table.
    """
    _writer(df, fmt).save(path)


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and return that table, for results used several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slice_dir(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[object]) -> str:
    """The folder of a slice, its values written as Spark's writer writes them."""
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join([path.rstrip("/"), *[name(k, None if v is None else str(v)) for k, v in zip(keys, values, strict=True)]])


def replace_slices(df: DataFrame, path: str, keys: Sequence[str] = SLICE_KEYS,
                   clear: Iterable[Sequence[object]] = ()) -> DataFrame:
    """Store ``df`` partitioned by ``keys``, replacing only the slices present in ``df``.

    Slices absent from ``df`` are kept. Each slice named in ``clear`` (a tuple of key values) is
    emptied when ``df`` holds no rows for it, so a job whose result is empty still removes its
    earlier output. Failures raise. The replace of one slice is not atomic with the others.

    The rows are computed and written once; the slices among them are noted on the way. Rows of a slice are brought
    together first, so the number of files follows the rows and not slices times tasks; a large slice is still
    written by several tasks. Returns those slices, read back from the store. A NULL key is a slice of its own.
    """
    spark, keys, seen = df.sparkSession, list(keys), Observation()
    df.hint("rebalance", *keys).observe(seen, F.collect_set(F.struct(*keys)).alias("slices")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    written = [tuple(row) for row in seen.get["slices"]]
    for values in clear:
        if tuple(values) not in written:
            empty = spark.createDataFrame([], df.drop(*keys).schema)
            empty.write.mode("overwrite").parquet(_slice_dir(spark, path, keys, values))
    return slices_named(read_slices(spark, path, df.schema), keys, written).select(*df.columns)


def slices_named(df: DataFrame, keys: Sequence[str], slices: Sequence[Sequence[object]]) -> DataFrame:
    """The rows of ``df`` in the given slices; a NULL key value matches NULL. Other partitions are not scanned."""
    types = StructType([StructField(f"_{k}", df.schema[k].dataType) for k in keys])
    wanted = df.sparkSession.createDataFrame([tuple(s) for s in slices], types)
    for i, k in enumerate(keys):
        values = {s[i] for s in slices}
        df = df.filter(F.col(k).isin(*(values - {None})) | (F.col(k).isNull() if None in values else F.lit(False)))
    return df.join(F.broadcast(wanted), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


def read_slices(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a slice-partitioned table back with its declared schema (partition keys included)."""
    return spark.read.schema(schema).parquet(path)


def write_and_check(named: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Write each frame to ``root/<name>`` (replacing an earlier copy) and read it back.

    Returns one row per name: rows in the stored copy and rows of the copy equal in every column
    to a source row, counting multiplicity.
    """
    spark = next(iter(named.values())).sparkSession
    out = None
    for name, df in named.items():
        path = f"{root.rstrip('/')}/{name}"
        replace_table(df, path, fmt)
        back = read_table_at(spark, path, fmt, schema=df.schema if fmt == "csv" else None).select(*df.columns)
        row = back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written",
            multiset_overlap(back, df).select("matching").scalar().alias("rows_matching"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def export_tables(named: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Write a named set of computed tables to ``root`` in ``fmt`` (parquet or csv), one folder
    per name; returns rows written and rows read back equal to a computed row.

    Each table is computed once, so that sums in another order can't make a right copy look wrong.
    """
    shared_dir(next(iter(named.values())).sparkSession)
    return write_and_check({name: df.checkpoint() for name, df in named.items()}, root, fmt)


def snapshot_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Copy source tables unchanged to ``root/<name>`` as Parquet for offline inspection."""
    return write_and_check(tables, root, "parquet")


REFRESH_LOG_SCHEMA = "refresh_time timestamp_ntz, total_demand double, total_text string"


def refresh_log_entry(accepted: DataFrame, refresh_time: dt.datetime) -> DataFrame:
    """One log row: the refresh time and the total accepted demand pounds (0 when none),
    half-even to 2 places, also as text with thousands separators."""
    total = round_even(F.coalesce(F.sum("demand_pounds"), F.lit(0.0)), 2)
    return accepted.agg(total.alias("total_demand")).select(
        F.lit(refresh_time).cast("timestamp_ntz").alias("refresh_time"),
        "total_demand",
        format_total("total_demand").alias("total_text"),
    )


def append_refresh_log(entry: DataFrame, log_path: str) -> None:
    entry.write.mode("append").parquet(log_path)


def latest_refresh(spark: SparkSession, log_path: str) -> DataFrame:
    """The log entry with the greatest refresh time."""
    log = spark.read.schema(REFRESH_LOG_SCHEMA).parquet(log_path)
    return log.orderBy(F.col("refresh_time").desc()).limit(1)


# ---------------------------------------------------------------------------------------------
# Entry points over a folder of tables


#: Refresh time for callers that name none: the end of the horizon of planning data in hand.
HORIZON_END = dt.datetime(2026, 7, 1)


def refresh_log_at(spark: SparkSession, root: str, refresh_time: dt.datetime = HORIZON_END,
                   log_path: str | None = None) -> DataFrame:
    """Append the control total of the refresh at ``refresh_time`` to the log and read back the latest entry."""
    from plantline.plans.planning import accepted_demand

    log_path = log_path or scratch_path(spark, "refresh_log")
    append_refresh_log(refresh_log_entry(accepted_demand(Tables(spark, root)), refresh_time), log_path)
    return latest_refresh(spark, log_path)


PLANNING_INPUT_TABLES = ("item_master", "bom", "item_facility", "routing", "work_orders", "inventory",
                         "work_centers", "bulk_codes", "fg_plan", "schedule_bulk", "schedule_sku",
                         "unpacked_backlog")


def snapshot_tables_at(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the twelve planning input tables to ``target`` (a new shared folder by default)."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "snapshot")
    return snapshot_tables({name: t.table(name) for name in PLANNING_INPUT_TABLES}, target)


def export_planning_tables_at(spark: SparkSession, root: str, target: str | None = None,
                              fmt: str = "parquet") -> DataFrame:
    """Export blend recipes, packing rates and extrusion rates to ``target``."""
    from plantline.plans.planning import blend_recipes, extrusion_rates, item_attributes, packing_rates

    t = Tables(spark, root)
    attrs = item_attributes(t)
    target = target or scratch_path(spark, "export")
    named = {
        "blend_recipes": blend_recipes(t, attrs=attrs),
        "packing_rates": packing_rates(t, attrs=attrs),
        "extrusion_rates": extrusion_rates(t, attrs=attrs),
    }
    return export_tables(named, target, fmt)

