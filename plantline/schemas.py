"""Declared schemas of every input table.

Each table is cast once at ingest to these types. A missing required column fails early;
columns a source adds beyond these are dropped by :func:`conform`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, L, T = StringType(), DoubleType(), LongType(), TimestampNTZType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TABLES: dict[str, StructType] = {
    "item_master": _schema(
        ("src_ord", L), ("item_number", S), ("description", S), ("category_code", S),
        ("product_type", S), ("default_facility", S), ("item_weight", D), ("bag_weight", D),
        ("legacy_code", S),
    ),
    "bom": _schema(
        ("src_ord", L), ("item_number", S), ("facility", S), ("bom_code", S),
        ("component_item_number", S), ("quantity", D),
    ),
    "item_facility": _schema(
        ("src_ord", L), ("item_number", S), ("item_facility", S), ("item_status", S),
        ("buyable", S), ("formula_min_run_size", D),
    ),
    "routing": _schema(
        ("item_number", S), ("facility", S), ("bom_code", S), ("work_center", S),
        ("use_status", S), ("operation_number", S), ("operation_uom", S),
        ("operation_time", D), ("operation_time_units", S), ("base_quantity", D),
    ),
    "work_orders": _schema(
        ("work_order_number", S), ("item_number", S), ("facility", S), ("work_center", S),
        ("order_status", S), ("operation", S), ("planned_qty", D), ("completed_qty", D),
        ("planned_start", T), ("planned_end", T), ("purchase_order", S),
    ),
    "inventory": _schema(
        ("item_number", S), ("facility", S), ("item_status", S), ("stock_quantity", D),
    ),
    "work_centers": _schema(
        ("work_center", S), ("model_work_center", S), ("model_plant", S), ("area", S),
        ("isolate", S), ("facility", S),
    ),
    "bulk_codes": _schema(("id", S), ("type", S)),
    "fg_plan": _schema(
        ("item_number", S), ("family", S), ("family_sequence", S), ("product_priority", S),
        ("account", S), ("measure", D),
    ),
    "schedule_bulk": _schema(
        ("src_ord", L), ("run", S), ("machine", S), ("machine_code", S), ("facility", S),
        ("facility_code", S), ("bulk_code", S), ("extruder_sequence", L), ("starting", S),
        ("starting_hour", S), ("ending", S), ("ending_hour", S), ("prod_planned", D),
        ("prod_att", D), ("shrinkage", D), ("last_change_over", D), ("stuck_time", D),
        ("hours", D), ("fg_assigned", S), ("work_order", S), ("original_due_date", S),
        ("purchase_order", S), ("sales_order", S), ("entity", S), ("seed", S), ("week", S),
        ("waste", D),
    ),
    "schedule_sku": _schema(
        ("run", S), ("machine", S), ("machine_code", S), ("facility", S), ("facility_code", S),
        ("sku", S), ("formula", S), ("machines_sequences", L), ("starting_date", S),
        ("starting_hour", S), ("ending_date", S), ("ending_hour", S),
        ("production_demand_pounds", D), ("demand_attained_pounds", D),
        ("order_demand_bags", D), ("demand_attained_bags", D), ("inventory_demand_pounds", D),
        ("work_order", S), ("order_demand_pounds", D), ("production_demand_bags", D),
        ("sku_description", S), ("inventory_demand_bags", D), ("original_due_date", S),
        ("hours", D), ("purchase_order", S), ("sales_order", S), ("entity", S), ("seed", S),
    ),
    "unpacked_backlog": _schema(
        ("finished_good", S), ("due_date", S), ("location", S), ("amount_unpacked", D),
        ("work_order", S), ("purchase_order", S), ("run", S),
    ),
    "order_extrusion": _schema(
        ("src_ord", L), ("machine_code", S), ("bulk_code", S), ("work_order", S), ("starting", S),
        ("starting_hour", S), ("ending", S), ("ending_hour", S), ("prod_att", D),
    ),
    "order_packing": _schema(
        ("src_ord", L), ("machine_code", S), ("sku", S), ("work_order", S), ("original_due_date", S),
        ("starting_date", S), ("starting_hour", S), ("ending_date", S), ("ending_hour", S),
        ("demand_attained_pounds", D),
    ),
}

# Tables whose row order carries meaning; they must bring a src_ord column.
ORDERED_TABLES = ("item_master", "bom", "item_facility", "schedule_bulk")

# Columns each table must have for the jobs to run (the key columns the jobs join on).
REQUIRED: dict[str, tuple[str, ...]] = {
    "item_master": ("src_ord", "item_number", "category_code"),
    "bom": ("src_ord", "item_number", "facility", "bom_code", "component_item_number"),
    "item_facility": ("src_ord", "item_number", "item_facility"),
    "routing": ("item_number", "facility", "bom_code", "work_center"),
    "work_orders": ("work_order_number", "item_number", "planned_qty"),
    "inventory": ("item_number", "facility", "item_status"),
    "work_centers": ("work_center",),
    "bulk_codes": ("id", "type"),
    "fg_plan": ("item_number",),
    "schedule_bulk": ("src_ord", "run", "machine", "bulk_code", "extruder_sequence"),
    "schedule_sku": ("run", "machine", "sku"),
    "unpacked_backlog": ("finished_good",),
    "order_extrusion": ("work_order", "bulk_code"),
    "order_packing": ("work_order",),
}


class MissingColumnError(ValueError):
    """A source lacks a column that the table's declared schema requires."""


def all_text(schema: StructType) -> StructType:
    """The same field names with every type replaced by string, for text-only sources."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def conform(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast once to their declared types.

    Columns the source lacks come back as typed NULLs unless they are required, in which case
    :class:`MissingColumnError` is raised. The casts run under the session's ANSI setting, so a
    value that cannot be converted fails the job instead of silently becoming NULL.
    """
    schema = TABLES[table]
    need = REQUIRED[table] if required is None else required
    present = set(df.columns)
    missing = [c for c in need if c not in present]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s) {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
