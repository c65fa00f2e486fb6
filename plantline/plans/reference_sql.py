"""Reference SQL (DuckDB dialect) for the planning and report tables.

Each constant states what one table holds, written the direct way: whole-partition windows,
brute-force nearest search, correlated lookups. The test suite runs them over the same Parquet
tables, registered as views under their table names, and compares them with the Spark plans,
which are shaped for scale instead. The process date is ``current_date`` and the entity
``'ENTITY'``, the Spark defaults.
"""

from __future__ import annotations


def _text_fill(c: str, missing: bool = True) -> str:
    """Report convention for a text column: NULL (and, optionally, 'missing') become '0'."""
    cond = f"{c} IS NULL OR {c} = 'missing'" if missing else f"{c} IS NULL"
    return f"CASE WHEN {cond} THEN '0' ELSE {c} END"


def _missing(c: str) -> str:
    return f"CASE WHEN {c} = 'missing' THEN '0' ELSE {c} END"


def _date(c: str) -> str:
    return f"TRY_CAST(split_part(split_part({c}, ' ', 1), 'T', 1) AS DATE)"


_BOM_CODE = "CASE {f} WHEN '20001' THEN '20' WHEN '20005' THEN '40' WHEN '20006' THEN '45' END"
_PLANT_FACILITY = ("CASE {p} WHEN 'PLANT A1' THEN '20001' WHEN 'PC10' THEN '20005' WHEN 'PC30' THEN '20005' "
                   "WHEN 'SOUTH SP' THEN '20006' END")
_FACILITY_NAME = "CASE {f} WHEN '20001' THEN 'PLANT A1' WHEN '20005' THEN 'PC30' WHEN '20006' THEN 'SOUTH SP' ELSE '0' END"
_SCHEDULE_RUN = "(SELECT run FROM schedule_bulk ORDER BY src_ord LIMIT 1)"

ITEM_ATTRIBUTES_CTE = """
attrs AS (
  SELECT item_number,
    arg_min(description, src_ord) FILTER (WHERE description IS NOT NULL) AS description,
    arg_min(category_code, src_ord) FILTER (WHERE category_code IS NOT NULL) AS category_code,
    arg_min(product_type, src_ord) FILTER (WHERE product_type IS NOT NULL) AS product_type,
    arg_min(default_facility, src_ord) FILTER (WHERE default_facility IS NOT NULL) AS default_facility,
    arg_min(item_weight, src_ord) FILTER (WHERE item_weight IS NOT NULL) AS item_weight,
    arg_min(bag_weight, src_ord) FILTER (WHERE bag_weight IS NOT NULL) AS bag_weight,
    arg_min(legacy_code, src_ord) FILTER (WHERE legacy_code IS NOT NULL) AS legacy_code
  FROM item_master GROUP BY item_number)"""

ITEM_ATTRIBUTES_SQL = f"WITH {ITEM_ATTRIBUTES_CTE} SELECT * FROM attrs"

ITEM_KEY_VIOLATIONS_SQL = """
SELECT item_number, count(*) AS row_count FROM item_master GROUP BY item_number HAVING count(*) > 1"""

FG_LINES_CTE = f"""
fg AS (
  SELECT item_number, default_facility, bag_weight FROM attrs
  WHERE category_code = 'FG' AND item_weight IS NOT NULL AND bag_weight IS NOT NULL),
lines AS (SELECT b.*, fg.default_facility, fg.bag_weight FROM bom b JOIN fg USING (item_number)),
chosen AS (
  SELECT item_number,
    coalesce(bool_or(facility = default_facility), false) AS is_default,
    CASE WHEN coalesce(bool_or(facility = default_facility), false) THEN any_value(default_facility)
         ELSE arg_min(facility, src_ord) END AS chosen_facility
  FROM lines GROUP BY item_number)"""

RECIPES_CTE = f"""
{FG_LINES_CTE},
kept AS (
  SELECT l.*, a.legacy_code AS comp_legacy FROM lines l
  JOIN chosen c USING (item_number)
  JOIN attrs a ON a.item_number = l.component_item_number
  WHERE l.facility = c.chosen_facility AND l.bom_code = {_BOM_CODE.format(f='l.facility')}
    AND a.category_code = 'INT'),
shares AS (
  SELECT k.*, CASE WHEN sum(quantity) OVER (PARTITION BY item_number) = 0 THEN NULL
                   ELSE quantity / sum(quantity) OVER (PARTITION BY item_number) END AS blend_percentage
  FROM kept k),
minrun AS (
  SELECT item_number, arg_min(formula_min_run_size, src_ord) FILTER (WHERE formula_min_run_size IS NOT NULL) AS mrs
  FROM item_facility GROUP BY item_number),
recipes_base AS (
  SELECT s.item_number AS finished_good, coalesce(p.family, 'NONE') AS family,
    s.component_item_number AS component_formula, 0::BIGINT AS color, 0::BIGINT AS shape,
    upper(coalesce(bc.type, '0')) AS category, bc.type AS type_shape_size, '0 - 0' AS dry_liquid_digest,
    s.blend_percentage, coalesce(p.family_sequence, '0') AS family_sequence, 0::BIGINT AS max_run_size_lb,
    round_even(s.bag_weight, 2) AS weight, coalesce(m.mrs, 0.0) AS minimum_run_size
  FROM shares s
  LEFT JOIN fg_plan p ON p.item_number = s.item_number
  LEFT JOIN bulk_codes bc ON bc.id = s.comp_legacy
  LEFT JOIN minrun m ON m.item_number = s.item_number),
recipes AS (SELECT * FROM recipes_base)"""

BLEND_RECIPES_SQL = f"WITH {ITEM_ATTRIBUTES_CTE}, {RECIPES_CTE} SELECT * FROM recipes"

BLEND_RECIPES_WEIGHT_OVERRIDE_SQL = f"""
WITH {ITEM_ATTRIBUTES_CTE}, {RECIPES_CTE}
SELECT finished_good, family, component_formula, color, shape, category, type_shape_size, dry_liquid_digest,
  blend_percentage, family_sequence, max_run_size_lb,
  CASE WHEN finished_good IN (SELECT item_number FROM fg_plan WHERE account = 'lb/Unit' AND measure = 500)
       THEN 500.0 ELSE weight END AS weight,
  minimum_run_size
FROM recipes"""

FG_FACILITY_CHOICE_SQL = f"""
WITH {ITEM_ATTRIBUTES_CTE}, {FG_LINES_CTE}
SELECT c.item_number, c.chosen_facility, c.is_default,
  count(*) FILTER (WHERE l.facility = c.chosen_facility) AS lines,
  coalesce(bool_or(l.bom_code = {_BOM_CODE.format(f='l.facility')}) FILTER (WHERE l.facility = c.chosen_facility), false) AS code_ok
FROM chosen c JOIN lines l USING (item_number)
GROUP BY c.item_number, c.chosen_facility, c.is_default"""

RECIPE_SHARE_CHECK_SQL = f"""
WITH {ITEM_ATTRIBUTES_CTE}, {RECIPES_CTE}
SELECT finished_good, count(*) AS lines, coalesce(sum(blend_percentage), 0.0) AS share_sum,
  count(*) FILTER (WHERE blend_percentage IS NULL) AS null_shares
FROM recipes GROUP BY finished_good
HAVING count(*) FILTER (WHERE blend_percentage IS NULL) > 0 OR abs(coalesce(sum(blend_percentage), 0.0) - 1) > 1e-9"""

RATES_CTE = f"""
rate_rows AS (
  SELECT r.item_number, w.model_plant, w.model_work_center, r.work_center AS code, w.isolate, w.area,
    a.category_code, r.base_quantity * a.item_weight AS num,
    (CASE r.operation_time_units WHEN '1' THEN 1.0 WHEN '2' THEN 60.0 END) * r.operation_time AS den
  FROM routing r
  JOIN work_centers w ON w.work_center = r.work_center
  JOIN attrs a ON a.item_number = r.item_number
  WHERE r.use_status = '2' AND r.bom_code = {_BOM_CODE.format(f='r.facility')}),
rates AS (
  SELECT *, CASE WHEN den <> 0 THEN (CASE WHEN num / den < 4000 THEN 4000.0 ELSE num / den END) END AS pph
  FROM rate_rows WHERE num IS NOT NULL AND den IS NOT NULL AND NOT (num = 0 AND den = 0)),
packing AS (
  SELECT item_number AS finished_good, model_plant AS plant, model_work_center AS packline, code,
    pph AS pounds_per_hour,
    (CASE isolate WHEN 'True' THEN 1 WHEN 'False' THEN 0 END)::INTEGER AS isolate,
    {_PLANT_FACILITY.format(p='model_plant')} AS facility_code
  FROM rates WHERE area = 'PACK' AND category_code = 'FG'),
extrusion AS (
  SELECT item_number AS component_formula, model_plant AS location, model_work_center AS extruder, code,
    pph AS pounds_per_hour, 0.001 AS shrinkage
  FROM rates WHERE area = 'EXTR' AND category_code = 'INT')"""

PACKING_RATES_SQL = f"WITH {ITEM_ATTRIBUTES_CTE}, {RATES_CTE} SELECT * FROM packing"
EXTRUSION_RATES_SQL = f"WITH {ITEM_ATTRIBUTES_CTE}, {RATES_CTE} SELECT * FROM extrusion"

DEMAND_CTE = f"""
{RECIPES_CTE},
{RATES_CTE},
elig AS (
  SELECT o.*, a.item_weight, a.description,
    round_even((o.planned_qty - o.completed_qty) * a.item_weight, 0) AS pounds
  FROM work_orders o JOIN attrs a USING (item_number) WHERE a.category_code = 'FG'),
goods AS (
  SELECT finished_good, bool_and(component_formula IN (SELECT component_formula FROM extrusion)) AS recipe_ok
  FROM recipes GROUP BY finished_good),
cls AS (
  SELECT e.*, g.finished_good IS NOT NULL AS in_breakout, coalesce(g.recipe_ok, false) AS recipe_ok
  FROM elig e LEFT JOIN goods g ON g.finished_good = e.item_number WHERE e.pounds > 0),
p3 AS (
  SELECT c.*, w.model_plant AS plant,
    EXISTS (SELECT 1 FROM packing p WHERE p.finished_good = c.item_number AND p.plant = w.model_plant) AS packing_ok
  FROM cls c LEFT JOIN work_centers w ON w.work_center = c.work_center
  WHERE c.in_breakout AND c.recipe_ok),
accepted AS (
  SELECT p3.item_number AS finished_good, p3.description, '0' AS customer, 0::BIGINT AS formula,
    0::BIGINT AS inventory, coalesce(fp.product_priority, '0') AS priority_product, '0' AS priority,
    p3.planned_end - INTERVAL 15 DAY AS raw_material_date, p3.pounds AS demand_pounds,
    p3.planned_end AS due_date, p3.plant AS location, 'missing' AS purchase_order, 'missing' AS sales_order,
    p3.planned_end AS original_due_date, 'ENTITY' AS entity, p3.work_order_number AS work_order,
    p3.work_center AS packline, current_date AS process_date, p3.facility
  FROM p3 LEFT JOIN fg_plan fp ON fp.item_number = p3.item_number WHERE p3.packing_ok),
rejected AS (
  SELECT item_number AS item_number_fg, work_order_number AS work_order,
    'Finished good not in breakout' AS cause, '0' AS item_number_int, pounds AS rejected_pounds,
    current_date AS process_date, 1::BIGINT AS run
  FROM cls WHERE NOT in_breakout
  UNION ALL
  SELECT c.item_number, c.work_order_number, 'At least one component has no extrusion rate',
    r.component_formula, c.pounds * r.blend_percentage, current_date, 1::BIGINT
  FROM cls c JOIN recipes r ON r.finished_good = c.item_number WHERE c.in_breakout AND NOT c.recipe_ok
  UNION ALL
  SELECT p3.item_number, p3.work_order_number, 'Finished good has no packing rate',
    r.component_formula, p3.pounds * r.blend_percentage, current_date, 1::BIGINT
  FROM p3 JOIN recipes r ON r.finished_good = p3.item_number WHERE NOT p3.packing_ok)"""

_DEMAND_WITH = f"WITH {ITEM_ATTRIBUTES_CTE}, {DEMAND_CTE}"

ACCEPTED_DEMAND_SQL = f"{_DEMAND_WITH} SELECT * FROM accepted"
REJECTED_DEMAND_SQL = f"{_DEMAND_WITH} SELECT * FROM rejected"

DEMAND_CONTROL_TOTAL_SQL = f"""{_DEMAND_WITH}
SELECT round_even(coalesce((SELECT sum(demand_pounds) FROM accepted), 0.0), 2) AS total_demand,
  format('{{:,.2f}}', round_even(coalesce((SELECT sum(demand_pounds) FROM accepted), 0.0), 2)) AS total_text,
  (SELECT count(*) FROM accepted) AS accepted_rows,
  (SELECT count(DISTINCT work_order) FROM rejected) AS rejected_orders,
  coalesce((SELECT sum(rejected_pounds) FROM rejected), 0.0) AS rejected_pounds"""

WEEKLY_DEMAND_SQL = f"""{_DEMAND_WITH}
SELECT date_trunc('week', due_date)::DATE AS week_start, sum(demand_pounds) AS demand_pounds
FROM accepted GROUP BY 1"""

DEMAND_BY_PLANT_WEEK_SQL = f"""{_DEMAND_WITH}
SELECT location, date_trunc('week', due_date)::DATE AS week_start, sum(demand_pounds) AS pounds,
  count(DISTINCT work_order) AS orders
FROM accepted GROUP BY 1, 2"""

REJECTED_POUNDS_BY_CAUSE_SQL = f"""{_DEMAND_WITH}
SELECT cause, count(DISTINCT work_order) AS orders, count(DISTINCT item_number_fg) AS finished_goods,
  sum(rejected_pounds) AS rejected_pounds
FROM rejected GROUP BY cause"""

COMPONENT_DEMAND_BY_WEEK_SQL = f"""{_DEMAND_WITH}
SELECT r.component_formula, a.facility, date_trunc('week', a.raw_material_date)::DATE AS week_start,
  coalesce(sum(a.demand_pounds * r.blend_percentage), 0.0) AS pounds, count(DISTINCT a.work_order) AS orders
FROM accepted a JOIN recipes r USING (finished_good) GROUP BY 1, 2, 3"""

COMPONENT_WHERE_USED_SQL = f"""{_DEMAND_WITH}
SELECT r.component_formula, count(DISTINCT r.finished_good) AS finished_goods,
  coalesce((SELECT sum(a.demand_pounds * r2.blend_percentage) FROM accepted a JOIN recipes r2 USING (finished_good)
            WHERE r2.component_formula = r.component_formula), 0.0) AS accepted_pounds,
  r.component_formula IN (SELECT component_formula FROM extrusion) AS has_extrusion_rate
FROM recipes r GROUP BY r.component_formula"""

POSITIONS_CTE = """
actual AS (
  SELECT i.item_number AS component_formula, i.facility,
    coalesce(sum(i.stock_quantity * a.item_weight), 0.0) AS actual
  FROM inventory i JOIN attrs a USING (item_number)
  WHERE i.item_status = 'A' AND i.facility IN (SELECT facility FROM work_centers WHERE facility IS NOT NULL)
    AND a.category_code = 'INT' AND a.item_weight IS NOT NULL
  GROUP BY 1, 2),
accfac AS (SELECT finished_good, facility, sum(demand_pounds) AS pounds FROM accepted GROUP BY 1, 2),
need AS (
  SELECT r.component_formula, af.facility, coalesce(sum(af.pounds * r.blend_percentage), 0.0) AS needed
  FROM accfac af JOIN recipes r USING (finished_good)
  JOIN item_facility f ON f.item_number = r.component_formula AND f.item_facility = af.facility
  WHERE f.item_status = '1' AND f.buyable = '2'
  GROUP BY 1, 2),
pos AS (
  SELECT coalesce(a.component_formula, n.component_formula) AS component_formula,
    coalesce(a.facility, n.facility) AS facility,
    coalesce(a.actual, 0.0) AS actual, coalesce(n.needed, 0.0) AS needed
  FROM actual a FULL JOIN need n ON a.component_formula = n.component_formula AND a.facility = n.facility),
bulk AS (SELECT component_formula, facility, greatest(actual, needed) AS quantity FROM pos)"""

_POS_WITH = f"{_DEMAND_WITH}, {POSITIONS_CTE}"

BULK_INVENTORY_SQL = f"{_POS_WITH} SELECT * FROM bulk"
INVENTORY_SHORTFALL_SQL = f"""{_POS_WITH}
SELECT component_formula, facility, actual, needed, needed - actual AS shortfall FROM pos WHERE needed > actual"""

_OPEN_BASE = """
SELECT o.work_order_number, o.item_number, o.facility, o.work_center, o.order_status, o.operation,
  o.planned_qty, o.completed_qty, o.planned_start::DATE AS planned_start, o.planned_end::DATE AS planned_end,
  o.purchase_order, a.category_code, a.item_weight
FROM work_orders o JOIN {master} a USING (item_number)
WHERE o.order_status = '1'
  AND ((a.category_code = 'INT' AND o.operation = '20') OR (a.category_code = 'FG' AND o.operation = '10'))"""

OPEN_WORK_ORDERS_SQL = f"""WITH {ITEM_ATTRIBUTES_CTE},
b AS ({_OPEN_BASE.format(master='attrs')}),
d AS (SELECT *, CASE WHEN category_code = 'FG' THEN (planned_qty - completed_qty) * item_weight
                     ELSE planned_qty - completed_qty END AS dem FROM b)
SELECT work_order_number, item_number, facility, work_center, order_status, operation, planned_qty,
  completed_qty, planned_start, planned_end, purchase_order, category_code, round_even(dem, 1) AS demand,
  '1' AS run, current_date AS process_date
FROM d WHERE dem > 0"""

PUBLISHED_CTE = f"""
pub_b AS ({_OPEN_BASE.format(master='attrs')}),
pub_d AS (SELECT *, trunc(CASE WHEN category_code = 'FG' THEN (planned_qty - completed_qty) * item_weight
                     ELSE planned_qty - completed_qty END)::BIGINT AS dem FROM pub_b),
published AS (
  SELECT work_order_number, item_number, facility, work_center, order_status, operation, planned_qty,
    completed_qty, planned_start, planned_end, purchase_order, category_code, dem AS demand,
    {_SCHEDULE_RUN} AS run, current_date AS process_date
  FROM pub_d WHERE dem > 0)"""

OPEN_WORK_ORDERS_PUBLISHED_SQL = f"WITH {ITEM_ATTRIBUTES_CTE}, {PUBLISHED_CTE} SELECT * FROM published"

OPEN_WORK_ORDERS_ALL_LINES_SQL = f"""WITH
b AS ({_OPEN_BASE.format(master='item_master')}),
d AS (SELECT *, trunc(CASE WHEN category_code = 'FG'
                           THEN (trunc(planned_qty) - trunc(completed_qty)) * item_weight
                           ELSE trunc(planned_qty) - trunc(completed_qty) END)::BIGINT AS dem FROM b)
SELECT work_order_number, item_number, facility, work_center, order_status, operation,
  planned_start, planned_end, purchase_order, category_code,
  CASE WHEN dem < 0 THEN 0 ELSE dem END AS demand, {_SCHEDULE_RUN} AS run, current_date AS process_date
FROM d"""

OPEN_ORDER_AGING_SQL = f"""WITH ow AS ({OPEN_WORK_ORDERS_SQL})
SELECT category_code, date_trunc('week', planned_end)::DATE AS week_start,
  count(DISTINCT work_order_number) AS orders, sum(demand) AS demand
FROM ow GROUP BY 1, 2"""

ORDERS_UNKNOWN_WORK_CENTER_SQL = """
SELECT * FROM work_orders o
WHERE o.work_center IS NULL OR o.work_center NOT IN (SELECT work_center FROM work_centers WHERE work_center IS NOT NULL)"""

PLAN_VS_PACKING_SCHEDULE_SQL = f"""{_DEMAND_WITH},
acc AS (SELECT finished_good AS item_number, sum(demand_pounds) AS accepted FROM accepted GROUP BY 1),
sch AS (SELECT sku AS item_number, coalesce(sum(demand_attained_pounds), 0.0) AS scheduled
        FROM schedule_sku WHERE run = '1' AND sku <> '0' GROUP BY 1)
SELECT coalesce(acc.item_number, sch.item_number) AS item_number, coalesce(accepted, 0.0) AS accepted,
  coalesce(scheduled, 0.0) AS scheduled, coalesce(accepted, 0.0) - coalesce(scheduled, 0.0) AS gap
FROM acc FULL JOIN sch ON acc.item_number = sch.item_number"""

# --- report facts -------------------------------------------------------------------------

_EXT_TEXT = ("run", "work_center", "work_center_code", "facility", "facility_code", "item_number",
             "starting_hour", "ending_hour", "item_ref", "work_order_ref", "purchase_order", "sales_order",
             "category_code")

EXTRUSION_RAW_CTE = f"""
ext_raw AS (
  SELECT run, machine AS work_center, machine_code AS work_center_code, facility, facility_code,
    bulk_code AS item_number, extruder_sequence AS sequence, {_date('starting')} AS starting_date, starting_hour,
    {_date('ending')} AS ending_date, ending_hour, {_date('original_due_date')} AS original_due_date,
    trunc(prod_planned)::BIGINT AS demand, trunc(prod_att)::BIGINT AS production,
    round_even(shrinkage, 1) AS shrinkage, round_even(last_change_over, 1) AS co_time,
    round_even(hours, 1) AS hours, round_even(stuck_time, 1) AS waiting_time, fg_assigned AS item_ref,
    work_order AS work_order_ref, purchase_order, sales_order, 'INT' AS category_code,
    current_date AS process_date, src_ord
  FROM schedule_bulk),
ext_src AS (
  SELECT {_text_fill('run')} AS run, {_text_fill('work_center')} AS work_center,
    {_text_fill('work_center_code')} AS work_center_code, {_text_fill('facility')} AS facility,
    {_text_fill('facility_code')} AS facility_code, {_text_fill('item_number')} AS item_number,
    coalesce(sequence, 0) AS sequence, starting_date, {_text_fill('starting_hour')} AS starting_hour,
    ending_date, {_text_fill('ending_hour')} AS ending_hour, original_due_date,
    coalesce(demand, 0) AS demand, coalesce(production, 0) AS production, coalesce(shrinkage, 0) AS shrinkage,
    coalesce(co_time, 0) AS co_time, coalesce(hours, 0) AS hours, coalesce(waiting_time, 0) AS waiting_time,
    {_text_fill('item_ref')} AS item_ref, {_text_fill('work_order_ref')} AS work_order_ref,
    {_text_fill('purchase_order')} AS purchase_order, {_text_fill('sales_order')} AS sales_order,
    category_code, process_date, src_ord
  FROM ext_raw),
ext AS (SELECT * EXCLUDE (src_ord) FROM ext_src)"""

EXTRUSION_FACTS_SQL = f"WITH {EXTRUSION_RAW_CTE} SELECT * FROM ext"

PACKING_CTE = f"""
pack_raw AS (
  SELECT {_SCHEDULE_RUN} AS run, machine AS work_center, machine_code AS work_center_code, facility,
    facility_code, sku AS item_number, formula AS diet, machines_sequences AS sequence,
    {_date('starting_date')} AS starting_date, starting_hour, {_date('ending_date')} AS ending_date,
    ending_hour, {_date('original_due_date')} AS original_due_date,
    trunc(production_demand_pounds)::BIGINT AS demand, trunc(demand_attained_pounds)::BIGINT AS production,
    trunc(order_demand_bags)::BIGINT AS bags_demand, trunc(demand_attained_bags)::BIGINT AS bags_production,
    trunc(inventory_demand_pounds)::BIGINT AS inventory, round_even(hours, 1) AS hours, work_order,
    purchase_order, sales_order, 'FG' AS category_code, current_date AS process_date
  FROM schedule_sku),
pack AS (
  SELECT {_text_fill('run')} AS run, {_text_fill('work_center')} AS work_center,
    {_text_fill('work_center_code')} AS work_center_code, {_text_fill('facility')} AS facility,
    {_text_fill('facility_code')} AS facility_code, {_text_fill('item_number')} AS item_number,
    {_text_fill('diet')} AS diet, coalesce(sequence, 0) AS sequence, starting_date,
    {_text_fill('starting_hour')} AS starting_hour, ending_date, {_text_fill('ending_hour')} AS ending_hour,
    original_due_date, coalesce(demand, 0) AS demand, coalesce(production, 0) AS production,
    coalesce(bags_demand, 0) AS bags_demand, coalesce(bags_production, 0) AS bags_production,
    coalesce(inventory, 0) AS inventory, coalesce(hours, 0) AS hours, {_text_fill('work_order')} AS work_order,
    {_text_fill('purchase_order')} AS purchase_order, {_text_fill('sales_order')} AS sales_order,
    category_code, process_date
  FROM pack_raw)"""

PACKING_FACTS_SQL = f"WITH {PACKING_CTE} SELECT * FROM pack"

INVENTORY_FACTS_CTE = f"""
invf AS (
  SELECT {_missing('component_formula')} AS item_number, {_missing('facility')} AS facility_code,
    {_FACILITY_NAME.format(f='facility')} AS facility, trunc(quantity)::BIGINT AS inventory,
    'Inventory' AS category_code, {_SCHEDULE_RUN} AS run, current_date AS process_date
  FROM bulk)"""

INVENTORY_FACTS_SQL = f"{_POS_WITH}, {INVENTORY_FACTS_CTE} SELECT * FROM invf"

BACKLOG_CTE = f"""
backlog AS (
  SELECT {_text_fill('finished_good', False)} AS item_number, {_date('due_date')} AS original_due_date,
    {_text_fill('location', False)} AS facility, coalesce(amount_unpacked, 0.0) AS unpacked_amount,
    {_text_fill('work_order', False)} AS work_order, {_text_fill('purchase_order', False)} AS purchase_order,
    {_SCHEDULE_RUN} AS run, 'Unpacked' AS category_code, current_date AS process_date
  FROM unpacked_backlog)"""

BACKLOG_FACTS_SQL = f"WITH {BACKLOG_CTE} SELECT * FROM backlog"

_UNIFIED_TEXT = ("run", "work_center", "work_center_code", "facility", "facility_code", "item_number", "diet",
                 "starting_hour", "ending_hour", "item_ref", "work_order_ref", "work_order", "purchase_order",
                 "sales_order", "category_code")
_UNIFIED_NUM = ("sequence", "demand", "production", "bags_demand", "bags_production", "inventory",
                "unpacked_amount", "shrinkage", "co_time", "hours", "waiting_time")
_UNIFIED_ORDER = ("run", "work_center", "work_center_code", "facility", "facility_code", "item_number", "diet",
                  "sequence", "starting_date", "starting_hour", "ending_date", "ending_hour", "original_due_date",
                  "demand", "production", "bags_demand", "bags_production", "inventory", "unpacked_amount",
                  "shrinkage", "co_time", "hours", "waiting_time", "item_ref", "work_order_ref", "work_order",
                  "purchase_order", "sales_order", "category_code", "process_date")


def _unified_select() -> str:
    out = []
    for c in _UNIFIED_ORDER:
        if c in _UNIFIED_TEXT:
            out.append(f"{_missing(f'coalesce({c}, {chr(39)}0{chr(39)})')} AS {c}")
        elif c in _UNIFIED_NUM:
            out.append(f"coalesce({c}, 0) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


UNIFIED_CTE = f"""
{EXTRUSION_RAW_CTE},
{PACKING_CTE},
{INVENTORY_FACTS_CTE},
{BACKLOG_CTE},
stacked AS (
  SELECT * FROM pack UNION ALL BY NAME SELECT * FROM ext UNION ALL BY NAME SELECT * FROM invf
  UNION ALL BY NAME SELECT * FROM backlog),
unified AS (SELECT {_unified_select()} FROM stacked WHERE coalesce(item_number, '0') <> '0')"""

_UNIFIED_WITH = f"{_POS_WITH}, {UNIFIED_CTE}"

UNIFIED_FACTS_SQL = f"{_UNIFIED_WITH} SELECT * FROM unified"


def _ts(d: str, h: str) -> str:
    return (f"CASE WHEN {d} IS NOT NULL AND regexp_full_match({h}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(strftime({d}, '%Y-%m-%d') || ' ' || {h}, '%Y-%m-%d %H:%M:%S') END")


_DAILY_OUT = ", ".join(
    {
        "starting_date": "CASE WHEN day IS NULL THEN starting_date ELSE ps::DATE END AS starting_date",
        "starting_hour": "CASE WHEN day IS NULL THEN starting_hour ELSE strftime(ps, '%H:%M:%S') END AS starting_hour",
        "ending_date": "CASE WHEN day IS NULL THEN ending_date ELSE pe::DATE END AS ending_date",
        "ending_hour": "CASE WHEN day IS NULL THEN ending_hour ELSE strftime(pe, '%H:%M:%S') END AS ending_hour",
        "hours": "CASE WHEN day IS NULL THEN 0.0 ELSE round_even((((date_diff('second', ps, pe) % 86400) + 86400) % 86400) / 3600.0, 2) END AS hours",
    }.get(c, c)
    for c in _UNIFIED_ORDER
)

DAILY_CTE = f"""
u2 AS (SELECT *, {_ts('starting_date', 'starting_hour')} AS s, {_ts('ending_date', 'ending_hour')} AS e FROM unified),
days AS (
  SELECT u2.*, d.day FROM u2,
    LATERAL (SELECT unnest(generate_series(u2.s::DATE::TIMESTAMP, greatest(u2.s::DATE, u2.e::DATE)::TIMESTAMP,
                                           INTERVAL 1 DAY)) AS day) d
  WHERE u2.s IS NOT NULL AND u2.e IS NOT NULL
  UNION ALL
  SELECT u2.*, NULL::TIMESTAMP AS day FROM u2 WHERE u2.s IS NULL OR u2.e IS NULL),
pieces AS (
  SELECT *, CASE WHEN e < s THEN s ELSE greatest(s, day) END AS ps,
            CASE WHEN e < s THEN e ELSE least(e, day + INTERVAL '23:59:59') END AS pe
  FROM days),
daily AS (SELECT {_DAILY_OUT} FROM pieces)"""

DAILY_FACTS_SQL = f"{_UNIFIED_WITH}, {DAILY_CTE} SELECT * FROM daily"

WORK_CENTER_DAILY_HOURS_SQL = f"""{_UNIFIED_WITH}, {DAILY_CTE}
SELECT run, category_code, work_center, starting_date, sum(hours) AS hours, count(*) AS pieces,
  sum(hours) / 24.0 AS utilization
FROM daily WHERE category_code IN ('INT', 'FG') AND starting_date IS NOT NULL
GROUP BY 1, 2, 3, 4"""

CAMPAIGN_RAW_CTE = """
flagged AS (
  SELECT *, CASE WHEN lag(item_number) OVER w IS NULL AND row_number() OVER w = 1 THEN 1
                 WHEN lag(item_number) OVER w IS DISTINCT FROM item_number THEN 1 ELSE 0 END AS st
  FROM ext_src WINDOW w AS (PARTITION BY run, work_center ORDER BY sequence, src_ord)),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY run, work_center ORDER BY sequence, src_ord ROWS UNBOUNDED PRECEDING) AS cid
  FROM flagged),
camp_raw AS (
  SELECT run, work_center, cid,
    first(sequence ORDER BY sequence, src_ord) AS sequence,
    first(item_number ORDER BY sequence, src_ord) AS item_number,
    first(purchase_order ORDER BY sequence, src_ord) AS purchase_order,
    first(starting_date ORDER BY sequence, src_ord) AS starting_date,
    first(starting_hour ORDER BY sequence, src_ord) AS starting_hour,
    last(ending_date ORDER BY sequence, src_ord) AS ending_date,
    last(ending_hour ORDER BY sequence, src_ord) AS ending_hour,
    first(process_date ORDER BY sequence, src_ord) AS process_date,
    first(facility ORDER BY sequence, src_ord) AS facility,
    first(work_center_code ORDER BY sequence, src_ord) AS work_center_code,
    first(facility_code ORDER BY sequence, src_ord) AS facility_code,
    first(work_order_ref ORDER BY sequence, src_ord) AS work_order_ref,
    round_even(sum(demand), 1) AS demand, round_even(sum(production), 1) AS production,
    round_even(sum(hours), 1) AS hours
  FROM numbered GROUP BY run, work_center, cid)"""

CAMPAIGNS_CTE = f"""
{CAMPAIGN_RAW_CTE},
stock AS (SELECT item_number, facility_code, sum(inventory) AS inventory FROM invf GROUP BY 1, 2),
camps AS (
  SELECT c.run, c.work_center, c.sequence, c.item_number, c.purchase_order, c.starting_date, c.starting_hour,
    c.ending_date, c.ending_hour, c.process_date, c.facility, c.work_center_code, c.facility_code,
    s.inventory, c.work_order_ref, c.demand, c.production, c.hours, c.cid
  FROM camp_raw c LEFT JOIN stock s ON s.item_number = c.item_number AND s.facility_code = c.facility_code)"""

_CAMP_WITH = f"{_POS_WITH}, {INVENTORY_FACTS_CTE}, {EXTRUSION_RAW_CTE}, {CAMPAIGNS_CTE}"

CAMPAIGNS_SQL = f"{_CAMP_WITH} SELECT * EXCLUDE (cid) FROM camps"

ASSIGNED_CTE = f"""
{PUBLISHED_CTE},
cand AS (SELECT item_number, demand, work_order_number FROM published WHERE category_code = 'INT'),
ranked AS (
  SELECT c.*, o.demand AS o_demand, o.work_order_number AS o_wo,
    row_number() OVER (
      PARTITION BY c.run, c.work_center, c.cid
      ORDER BY abs(c.production - o.demand), o.demand,
        CASE WHEN o.demand <= c.production THEN o.work_order_number END DESC NULLS LAST,
        CASE WHEN o.demand > c.production THEN o.work_order_number END ASC NULLS LAST) AS rk
  FROM camps c LEFT JOIN cand o ON o.item_number = c.item_number
  WHERE c.item_number <> '0'),
assigned AS (
  SELECT run, work_center, sequence, item_number, purchase_order, starting_date, starting_hour, ending_date,
    ending_hour, process_date, facility, work_center_code, facility_code, inventory, work_order_ref,
    production, hours, coalesce(o_demand, 0)::BIGINT AS demand, coalesce(o_wo, '0') AS work_order_assigned,
    CASE WHEN o_demand IS NOT NULL AND o_demand <> 0 AND production / o_demand * 100 BETWEEN 95 AND 105
         THEN 'Close' ELSE 'Distant' END AS close_distant,
    coalesce(strftime(starting_date, '%Y-%m-%d') || ' ' || starting_hour, '0') AS starting_time,
    coalesce(strftime(ending_date, '%Y-%m-%d') || ' ' || ending_hour, '0') AS ending_time
  FROM ranked WHERE rk = 1)"""

_ASSIGNED_WITH = f"{_CAMP_WITH}, {ASSIGNED_CTE}"

ASSIGNED_CAMPAIGNS_SQL = f"{_ASSIGNED_WITH} SELECT * FROM assigned"

CAMPAIGN_ATTAINMENT_SQL = f"""{_ASSIGNED_WITH}
SELECT item_number, count(*) AS campaigns, count(*) FILTER (WHERE close_distant = 'Close') AS close,
  count(*) FILTER (WHERE work_order_assigned = '0') AS unmatched, sum(production) AS production,
  sum(demand) AS assigned_demand
FROM assigned GROUP BY item_number"""

LATE_CAMPAIGNS_SQL = f"""{_ASSIGNED_WITH}
SELECT a.run, a.work_center, a.sequence, a.item_number, a.work_order_assigned, a.ending_date, p.planned_end,
  date_diff('day', p.planned_end, a.ending_date)::INTEGER AS days_late
FROM assigned a JOIN published p ON p.work_order_number = a.work_order_assigned AND p.item_number = a.item_number
WHERE a.work_order_assigned <> '0' AND p.category_code = 'INT' AND a.ending_date IS NOT NULL
  AND p.planned_end IS NOT NULL AND a.ending_date > p.planned_end"""

CHANGEOVERS_PER_MACHINE_DAY_SQL = f"""{_CAMP_WITH}
SELECT run, work_center, starting_date, count(*) AS campaigns, count(DISTINCT item_number) AS items,
  sum(production) AS production
FROM camps GROUP BY 1, 2, 3"""

WEEK_LABELS_SQL = f"""WITH {EXTRUSION_RAW_CTE}
SELECT DISTINCT starting_date, 'Week ' || (weekofyear(starting_date) + 3)::VARCHAR AS label
FROM ext WHERE starting_date IS NOT NULL"""

PUBLISH_RUN_COMPARISON_SQL = f"""WITH {EXTRUSION_RAW_CTE}
SELECT item_number,
  coalesce(sum(production) FILTER (WHERE run = '1'), 0)::BIGINT AS production_a,
  coalesce(sum(production) FILTER (WHERE run = '2'), 0)::BIGINT AS production_b,
  coalesce(sum(hours) FILTER (WHERE run = '1'), 0)::DOUBLE AS hours_a,
  coalesce(sum(hours) FILTER (WHERE run = '2'), 0)::DOUBLE AS hours_b,
  (coalesce(sum(production) FILTER (WHERE run = '2'), 0) - coalesce(sum(production) FILTER (WHERE run = '1'), 0))::BIGINT
    AS diff_production
FROM ext WHERE item_number <> '0' AND run IN ('1', '2') GROUP BY item_number"""

SCHEDULE_ITEMS_UNKNOWN_SQL = f"""WITH {ITEM_ATTRIBUTES_CTE}
SELECT s.bulk_code, a.category_code AS category, count(*) AS rows
FROM schedule_bulk s LEFT JOIN attrs a ON a.item_number = s.bulk_code
WHERE s.bulk_code IS NOT NULL AND s.bulk_code <> '0' AND (a.category_code IS NULL OR a.category_code <> 'INT')
GROUP BY s.bulk_code, a.category_code"""

SCHEDULE_GAPS_SQL = f"""WITH {EXTRUSION_RAW_CTE},
t AS (SELECT run, work_center, sequence, src_ord, {_ts('starting_date', 'starting_hour')} AS s,
        {_ts('ending_date', 'ending_hour')} AS e FROM ext_src),
n AS (SELECT *, lead(sequence) OVER w AS next_sequence, lead(s) OVER w AS next_s,
        row_number() OVER w AS rn, count(*) OVER (PARTITION BY run, work_center) AS cnt
      FROM t WINDOW w AS (PARTITION BY run, work_center ORDER BY sequence, src_ord))
SELECT run, work_center, sequence, next_sequence, date_diff('second', e, next_s) / 3600.0 AS gap_hours
FROM n WHERE rn < cnt"""

APPROX_ITEMS_PER_WEEK_EXACT_SQL = f"""{_UNIFIED_WITH}
SELECT category_code, date_trunc('week', starting_date)::DATE AS week_start, count(*) AS rows,
  count(DISTINCT item_number) AS items
FROM unified WHERE category_code IN ('INT', 'FG') AND starting_date IS NOT NULL GROUP BY 1, 2"""

REFERENCE_SQL: dict[str, str] = {
    "item_attributes": ITEM_ATTRIBUTES_SQL,
    "item_key_violations": ITEM_KEY_VIOLATIONS_SQL,
    "blend_recipes": BLEND_RECIPES_SQL,
    "blend_recipes_weight_override": BLEND_RECIPES_WEIGHT_OVERRIDE_SQL,
    "fg_facility_choice": FG_FACILITY_CHOICE_SQL,
    "recipe_share_check": RECIPE_SHARE_CHECK_SQL,
    "packing_rates": PACKING_RATES_SQL,
    "extrusion_rates": EXTRUSION_RATES_SQL,
    "accepted_demand": ACCEPTED_DEMAND_SQL,
    "rejected_demand": REJECTED_DEMAND_SQL,
    "demand_control_total": DEMAND_CONTROL_TOTAL_SQL,
    "weekly_demand": WEEKLY_DEMAND_SQL,
    "demand_by_plant_week": DEMAND_BY_PLANT_WEEK_SQL,
    "rejected_pounds_by_cause": REJECTED_POUNDS_BY_CAUSE_SQL,
    "component_demand_by_week": COMPONENT_DEMAND_BY_WEEK_SQL,
    "component_where_used": COMPONENT_WHERE_USED_SQL,
    "bulk_inventory": BULK_INVENTORY_SQL,
    "inventory_shortfall": INVENTORY_SHORTFALL_SQL,
    "open_work_orders": OPEN_WORK_ORDERS_SQL,
    "open_work_orders_published": OPEN_WORK_ORDERS_PUBLISHED_SQL,
    "open_work_orders_all_lines": OPEN_WORK_ORDERS_ALL_LINES_SQL,
    "open_order_aging": OPEN_ORDER_AGING_SQL,
    "orders_unknown_work_center": ORDERS_UNKNOWN_WORK_CENTER_SQL,
    "plan_vs_packing_schedule": PLAN_VS_PACKING_SCHEDULE_SQL,
    "extrusion_facts": EXTRUSION_FACTS_SQL,
    "packing_facts": PACKING_FACTS_SQL,
    "inventory_facts": INVENTORY_FACTS_SQL,
    "backlog_facts": BACKLOG_FACTS_SQL,
    "unified_facts": UNIFIED_FACTS_SQL,
    "daily_facts": DAILY_FACTS_SQL,
    "work_center_daily_hours": WORK_CENTER_DAILY_HOURS_SQL,
    "campaigns": CAMPAIGNS_SQL,
    "assigned_campaigns": ASSIGNED_CAMPAIGNS_SQL,
    "campaign_attainment": CAMPAIGN_ATTAINMENT_SQL,
    "late_campaigns": LATE_CAMPAIGNS_SQL,
    "changeovers_per_machine_day": CHANGEOVERS_PER_MACHINE_DAY_SQL,
    "week_labels": WEEK_LABELS_SQL,
    "publish_run_comparison": PUBLISH_RUN_COMPARISON_SQL,
    "schedule_items_unknown": SCHEDULE_ITEMS_UNKNOWN_SQL,
    "schedule_gaps": SCHEDULE_GAPS_SQL,
}

BOM_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT item_number AS src, component_item_number AS dst FROM bom
  WHERE item_number IS NOT NULL AND component_item_number IS NOT NULL),
walk(start, node, len, path) AS (
  SELECT src, dst, 1, [src, dst] FROM e
  UNION ALL
  SELECT w.start, e.dst, w.len + 1, list_append(w.path, e.dst)
  FROM walk w JOIN e ON e.src = w.node
  WHERE w.node <> w.start AND NOT list_contains(list_slice(w.path, 2, len(w.path)), e.dst))
SELECT start AS item_number, min(len)::INTEGER AS cycle_length FROM walk WHERE node = start GROUP BY start"""

MULTI_LEVEL_REQUIREMENTS_SQL = f"""WITH RECURSIVE {ITEM_ATTRIBUTES_CTE}, {DEMAND_CTE},
pl AS (SELECT b.*, a.default_facility FROM bom b LEFT JOIN attrs a USING (item_number)),
pchosen AS (
  SELECT item_number,
    CASE WHEN coalesce(bool_or(facility = default_facility), false) THEN any_value(default_facility)
         ELSE arg_min(facility, src_ord) END AS chosen_facility
  FROM pl GROUP BY item_number),
pkept AS (
  SELECT pl.* FROM pl JOIN pchosen c USING (item_number)
  WHERE pl.facility = c.chosen_facility AND pl.bom_code = {_BOM_CODE.format(f='pl.facility')}),
edges AS (
  SELECT item_number AS parent, component_item_number AS child,
    CASE WHEN sum(quantity) OVER (PARTITION BY item_number) = 0 THEN NULL
         ELSE quantity / sum(quantity) OVER (PARTITION BY item_number) END AS share
  FROM pkept),
start AS (SELECT finished_good AS item, sum(demand_pounds) AS pounds FROM accepted GROUP BY 1),
walk(item, pounds, level, path) AS (
  SELECT item, pounds, 0, [item] FROM start
  UNION ALL
  SELECT e.child, w.pounds * e.share, w.level + 1, list_append(w.path, e.child)
  FROM walk w JOIN edges e ON e.parent = w.item
  WHERE e.share IS NOT NULL AND NOT list_contains(w.path, e.child))
SELECT item AS item_number, sum(pounds) AS pounds, max(level)::INTEGER AS max_level
FROM walk WHERE level > 0 GROUP BY item"""

REFERENCE_SQL["bom_cycles"] = BOM_CYCLES_SQL
REFERENCE_SQL["multi_level_requirements"] = MULTI_LEVEL_REQUIREMENTS_SQL

BACKLOG_BY_WEEK_SQL = f"""WITH {BACKLOG_CTE}
SELECT facility, date_trunc('week', original_due_date)::DATE AS week_start, sum(unpacked_amount) AS unpacked_pounds,
  count(DISTINCT work_order) AS orders, count(*) AS rows
FROM backlog GROUP BY 1, 2"""

REFERENCE_SQL["backlog_by_week"] = BACKLOG_BY_WEEK_SQL

COMPONENT_AVAILABILITY_BY_WEEK_SQL = f"""{_POS_WITH},
wk AS (
  SELECT r.component_formula, a.facility, date_trunc('week', a.raw_material_date)::DATE AS week_start,
    coalesce(sum(a.demand_pounds * r.blend_percentage), 0.0) AS pounds
  FROM accepted a JOIN recipes r USING (finished_good) GROUP BY 1, 2, 3),
cum AS (
  SELECT w.component_formula, w.facility, w.week_start, w.pounds,
    sum(w.pounds) OVER (PARTITION BY w.component_formula, w.facility ORDER BY w.week_start NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pounds,
    coalesce(s.actual, 0.0) AS stock_pounds
  FROM wk w LEFT JOIN actual s ON s.component_formula = w.component_formula AND s.facility = w.facility)
SELECT component_formula, facility, week_start, pounds, cumulative_pounds, stock_pounds,
  stock_pounds - cumulative_pounds AS remaining_pounds, cumulative_pounds > stock_pounds AS short,
  min(CASE WHEN cumulative_pounds > stock_pounds THEN week_start END)
    OVER (PARTITION BY component_formula, facility) AS first_short_week
FROM cum"""

def _weekly_load_sql(rows: str) -> str:
    """Weekly hours per (run, work center) over the named report-shape schedule rows."""
    return f"""
t AS (SELECT run, work_center, {_ts('starting_date', 'starting_hour')} AS s,
        {_ts('ending_date', 'ending_hour')} AS e FROM {rows}),
pieces AS (
  SELECT t.run, t.work_center, w.wk::DATE AS week_start,
    date_diff('second', greatest(t.s, w.wk), least(t.e, w.wk + INTERVAL 7 DAY)) AS secs
  FROM t, LATERAL (SELECT unnest(generate_series(date_trunc('week', t.s), t.e - INTERVAL 1 MICROSECOND,
                                                 INTERVAL 7 DAY)) AS wk) w
  WHERE t.s IS NOT NULL AND t.e IS NOT NULL AND t.e > t.s)
SELECT run, work_center, week_start, weekofyear(week_start) AS iso_week, sum(secs) / 3600.0 AS scheduled_hours,
  count(*) AS rows, 168.0 AS available_hours, sum(secs) / 3600.0 / 168.0 AS load,
  sum(secs) / 3600.0 > 168.0 AS over_capacity
FROM pieces GROUP BY 1, 2, 3"""


EXTRUDER_LOAD_BY_WEEK_SQL = f"WITH {EXTRUSION_RAW_CTE}, {_weekly_load_sql('ext_src')}"
# Loads and balances keep each packing row's own run.
_OWN_RUN_PACKING = PACKING_CTE.replace(f"{_SCHEDULE_RUN} AS run", "run")

PACKLINE_LOAD_BY_WEEK_SQL = f"WITH {_OWN_RUN_PACKING}, {_weekly_load_sql('pack')}"

CAMPAIGN_DAILY_PRODUCTION_SQL = f"""WITH {EXTRUSION_RAW_CTE}, {CAMPAIGN_RAW_CTE},
firsts AS (
  SELECT run, work_center, cid, first(sequence ORDER BY sequence, src_ord) AS campaign_sequence,
    first(src_ord ORDER BY sequence, src_ord) AS campaign_first_row
  FROM numbered GROUP BY 1, 2, 3),
t AS (SELECT run, work_center, cid, item_number, starting_date, production,
        {_ts('starting_date', 'starting_hour')} AS s, {_ts('ending_date', 'ending_hour')} AS e FROM numbered),
pieces AS (
  SELECT t.run, t.work_center, t.cid, t.item_number, d.day::DATE AS day,
    date_diff('second', greatest(t.s, d.day), least(t.e, d.day + INTERVAL 1 DAY)) AS secs,
    t.production * date_diff('second', greatest(t.s, d.day), least(t.e, d.day + INTERVAL 1 DAY))
      / date_diff('second', t.s, t.e) AS pounds
  FROM t, LATERAL (SELECT unnest(generate_series(t.s::DATE::TIMESTAMP, t.e - INTERVAL 1 MICROSECOND,
                                                 INTERVAL 1 DAY)) AS day) d
  WHERE t.s IS NOT NULL AND t.e IS NOT NULL AND t.e > t.s
  UNION ALL
  SELECT run, work_center, cid, item_number, starting_date AS day, 0 AS secs, production::DOUBLE AS pounds
  FROM t WHERE s IS NULL OR e IS NULL OR e <= s)
SELECT p.run, p.work_center, f.campaign_sequence, f.campaign_first_row, p.item_number, p.day,
  sum(p.secs) / 3600.0 AS hours, sum(p.pounds) AS production, count(*) AS rows
FROM pieces p JOIN firsts f USING (run, work_center, cid)
GROUP BY p.run, p.work_center, f.campaign_sequence, f.campaign_first_row, p.cid, p.item_number, p.day"""

def _apportion_sql(src: str, keys: str) -> str:
    """Rows of ``src`` (with s, e, starting_date, amount) split by day in proportion to seconds."""
    return f"""
  SELECT {keys}, d.day::DATE AS day,
    x.amount * date_diff('second', greatest(x.s, d.day), least(x.e, d.day + INTERVAL 1 DAY))
      / date_diff('second', x.s, x.e) AS amount
  FROM {src} x, LATERAL (SELECT unnest(generate_series(x.s::DATE::TIMESTAMP, x.e - INTERVAL 1 MICROSECOND,
                                                       INTERVAL 1 DAY)) AS day) d
  WHERE x.s IS NOT NULL AND x.e IS NOT NULL AND x.e > x.s
  UNION ALL
  SELECT {keys}, x.starting_date AS day, x.amount FROM {src} x WHERE x.s IS NULL OR x.e IS NULL OR x.e <= x.s"""


INTERMEDIATE_DAILY_BALANCE_SQL = f"""{_UNIFIED_WITH.replace(PACKING_CTE, _OWN_RUN_PACKING)},
et AS (SELECT run, item_number AS component_formula, facility_code AS facility, starting_date,
         production::DOUBLE AS amount, {_ts('starting_date', 'starting_hour')} AS s,
         {_ts('ending_date', 'ending_hour')} AS e FROM ext_src),
pt AS (SELECT run, item_number AS finished_good, facility_code AS facility, starting_date,
         production::DOUBLE AS amount, {_ts('starting_date', 'starting_hour')} AS s,
         {_ts('ending_date', 'ending_hour')} AS e FROM pack),
made AS (
  SELECT run, component_formula, facility, day, sum(amount) AS made_pounds
  FROM ({_apportion_sql('et', 'x.run, x.component_formula, x.facility')}) GROUP BY 1, 2, 3, 4),
packed AS (
  SELECT run, finished_good, facility, day, sum(amount) AS packed
  FROM ({_apportion_sql('pt', 'x.run, x.finished_good, x.facility')}) GROUP BY 1, 2, 3, 4),
used AS (
  SELECT p.run, r.component_formula, p.facility, p.day, coalesce(sum(p.packed * r.blend_percentage), 0.0) AS used_pounds
  FROM packed p JOIN recipes r ON r.finished_good = p.finished_good GROUP BY 1, 2, 3, 4),
daily AS (
  SELECT coalesce(m.run, u.run) AS run, coalesce(m.component_formula, u.component_formula) AS component_formula,
    coalesce(m.facility, u.facility) AS facility, coalesce(m.day, u.day) AS day,
    coalesce(m.made_pounds, 0.0) AS made_pounds, coalesce(u.used_pounds, 0.0) AS used_pounds
  FROM made m FULL JOIN used u ON m.run = u.run AND m.component_formula = u.component_formula
    AND m.facility = u.facility AND m.day IS NOT DISTINCT FROM u.day),
bal AS (
  SELECT d.*, coalesce(a.actual, 0.0) AS stock_pounds FROM daily d
  LEFT JOIN actual a ON a.component_formula = d.component_formula AND a.facility = d.facility),
runbal AS (
  SELECT *, stock_pounds + sum(made_pounds - used_pounds) OVER (
      PARTITION BY run, component_formula, facility ORDER BY day NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_pounds
  FROM bal)
SELECT run, component_formula, facility, day, made_pounds, used_pounds, stock_pounds, balance_pounds,
  balance_pounds < 0 AS short,
  min(CASE WHEN balance_pounds < 0 THEN day END) OVER (PARTITION BY run, component_formula, facility) AS first_short_day
FROM runbal"""

EXTRUDER_TIME_BY_WEEK_SQL = f"""WITH {EXTRUSION_RAW_CTE}
SELECT run, work_center, date_trunc('week', starting_date)::DATE AS week_start, count(*) AS rows,
  sum(hours) AS scheduled_hours, sum(co_time) AS changeover_hours, sum(waiting_time) AS waiting_hours,
  sum(demand) AS planned_pounds, sum(production) AS attained_pounds,
  CASE WHEN sum(demand) = 0 THEN NULL ELSE sum(production)::DOUBLE / sum(demand) END AS attainment
FROM ext GROUP BY 1, 2, 3"""

REFERENCE_SQL["extruder_time_by_week"] = EXTRUDER_TIME_BY_WEEK_SQL
REFERENCE_SQL["intermediate_daily_balance"] = INTERMEDIATE_DAILY_BALANCE_SQL
REFERENCE_SQL["component_availability_by_week"] = COMPONENT_AVAILABILITY_BY_WEEK_SQL
REFERENCE_SQL["extruder_load_by_week"] = EXTRUDER_LOAD_BY_WEEK_SQL
REFERENCE_SQL["packline_load_by_week"] = PACKLINE_LOAD_BY_WEEK_SQL
REFERENCE_SQL["campaign_daily_production"] = CAMPAIGN_DAILY_PRODUCTION_SQL

# ---------------------------------------------------------------------------------------------
# Released schedules and routing


def _text_day(c: str) -> str:
    return f"try_cast(split_part(split_part({c}, ' ', 1), 'T', 1) AS DATE)"


LATE_PACKING_ORDERS_SQL = f"""
WITH d AS (SELECT work_order, {_text_day('original_due_date')} AS due, {_text_day('ending_date')} AS ending_date, ending_hour,
             demand_attained_pounds AS pounds FROM order_packing WHERE work_order <> 'missing'),
e AS (SELECT *, {_ts('ending_date', 'ending_hour')} AS e FROM d),
o AS (SELECT *, min(due) OVER (PARTITION BY work_order) AS due_date FROM e)
SELECT work_order, due_date, max(e) AS last_end, date_diff('day', due_date, max(e)::DATE)::INTEGER AS days_late,
  sum(pounds) AS packed_pounds, coalesce(sum(pounds) FILTER (WHERE e::DATE > due_date), 0.0) AS late_pounds
FROM o GROUP BY work_order, due_date"""

WORK_ORDER_SCHEDULE_COVERAGE_SQL = f"""
WITH {ITEM_ATTRIBUTES_CTE},
w AS (SELECT DISTINCT * FROM work_orders),
o AS (SELECT w.work_order_number AS work_order, item_number, sum(round_even(planned_qty - completed_qty, 1)) AS demand
      FROM w JOIN attrs a USING (item_number)
      WHERE order_status = '1' AND a.category_code = 'INT' AND operation = '20' AND planned_qty - completed_qty > 0
      GROUP BY ALL)
SELECT o.work_order, o.item_number, any_value(demand) AS demand, count(s.work_order) AS slots,
  coalesce(sum(prod_att), 0.0) AS scheduled, coalesce(sum(prod_att), 0.0) / any_value(demand) AS coverage,
  min({_text_day('starting')}) AS first_day, max({_text_day('ending')}) AS last_day
FROM o LEFT JOIN order_extrusion s ON s.work_order = o.work_order AND s.bulk_code = o.item_number
GROUP BY o.work_order, o.item_number"""

PACKING_RATES_WEIGHT_OVERRIDE_SQL = "WITH " + ITEM_ATTRIBUTES_CTE + ", " + RATES_CTE.replace(
    "r.base_quantity * a.item_weight AS num", """r.base_quantity * CASE WHEN r.operation_time > 0.01 AND r.item_number IN (
      SELECT item_number FROM fg_plan WHERE account = 'lb/Unit' AND measure = 500 AND item_number IS NOT NULL)
      THEN 500.0 ELSE a.item_weight END AS num""") + " SELECT * FROM packing"

ROUTING_RATE_REJECTS_SQL = f"""
WITH {ITEM_ATTRIBUTES_CTE}
SELECT r.item_number, r.facility, r.bom_code, r.work_center, CASE
  WHEN r.bom_code IS DISTINCT FROM {_BOM_CODE.format(f='r.facility')} OR r.bom_code IS NULL THEN 'BOM code'
  WHEN r.use_status IS DISTINCT FROM '2' THEN 'Inactive'
  WHEN NOT EXISTS (SELECT 1 FROM work_centers w WHERE w.work_center = r.work_center) THEN 'Work center not modelled'
  WHEN a.item_number IS NULL THEN 'Item unknown'
  WHEN NOT EXISTS (SELECT 1 FROM work_centers w WHERE w.work_center = r.work_center
    AND ((w.area = 'PACK' AND a.category_code = 'FG') OR (w.area = 'EXTR' AND a.category_code = 'INT'))) THEN 'Area and category'
  WHEN r.operation_time_units IS NULL OR r.operation_time_units NOT IN ('1', '2') THEN 'Time unit'
  ELSE 'No rate' END AS reason
FROM routing r LEFT JOIN attrs a ON a.item_number = r.item_number
WHERE NOT coalesce(r.bom_code = {_BOM_CODE.format(f='r.facility')} AND r.use_status = '2'
  AND EXISTS (SELECT 1 FROM work_centers w WHERE w.work_center = r.work_center
    AND ((w.area = 'PACK' AND a.category_code = 'FG') OR (w.area = 'EXTR' AND a.category_code = 'INT')))
  AND r.operation_time_units IN ('1', '2') AND r.base_quantity * a.item_weight IS NOT NULL AND r.operation_time IS NOT NULL
  AND NOT (r.base_quantity * a.item_weight = 0 AND r.operation_time = 0), false)"""

REFERENCE_SQL["late_packing_orders"] = LATE_PACKING_ORDERS_SQL
REFERENCE_SQL["work_order_schedule_coverage"] = WORK_ORDER_SCHEDULE_COVERAGE_SQL
REFERENCE_SQL["packing_rates_weight_override"] = PACKING_RATES_WEIGHT_OVERRIDE_SQL
REFERENCE_SQL["routing_rate_rejects"] = ROUTING_RATE_REJECTS_SQL

ROUGH_CUT_CAPACITY_SQL = f"""{_DEMAND_WITH},
packed AS (
  SELECT 'PACK' AS area, a.location AS plant, date_trunc('week', a.due_date)::DATE AS week_start, a.demand_pounds AS pounds,
    (SELECT max(pounds_per_hour) FROM packing p WHERE p.finished_good = a.finished_good AND p.plant = a.location) AS rate
  FROM accepted a),
best AS (
  SELECT component_formula, location, pounds_per_hour,
    row_number() OVER (PARTITION BY component_formula ORDER BY pounds_per_hour DESC NULLS LAST, location) AS n
  FROM extrusion),
extruded AS (
  SELECT 'EXTR', b.location, date_trunc('week', a.raw_material_date)::DATE, a.demand_pounds * r.blend_percentage, b.pounds_per_hour
  FROM accepted a JOIN recipes r USING (finished_good) LEFT JOIN best b ON b.component_formula = r.component_formula AND b.n = 1
  WHERE r.blend_percentage IS NOT NULL),
needed AS (
  SELECT area, plant, week_start, sum(pounds) AS pounds, coalesce(sum(pounds / rate), 0.0) AS hours,
    (SELECT count(DISTINCT work_center) FROM work_centers w WHERE w.area = u.area AND w.model_plant = u.plant) AS lines
  FROM (SELECT * FROM packed UNION ALL SELECT * FROM extruded) u GROUP BY area, plant, week_start)
SELECT *, hours / (168.0 * lines) AS load FROM needed"""

REFERENCE_SQL["rough_cut_capacity"] = ROUGH_CUT_CAPACITY_SQL

DEMAND_BLOCKERS_SQL = f"""{_DEMAND_WITH},
o AS (SELECT row_number() OVER () AS n, work_order_number, item_number, work_center, pounds FROM elig WHERE pounds > 0),
b AS (
  SELECT n, 'recipe' AS kind, item_number AS item, NULL AS plant FROM o WHERE item_number NOT IN (SELECT finished_good FROM recipes)
  UNION SELECT n, 'extrusion rate', component_formula, NULL FROM o JOIN recipes r ON r.finished_good = o.item_number
    WHERE component_formula NOT IN (SELECT component_formula FROM extrusion)
  UNION SELECT n, 'work center', work_center, NULL FROM o
    WHERE NOT EXISTS (SELECT 1 FROM work_centers w WHERE w.work_center = o.work_center)
  UNION SELECT n, 'packing rate', item_number, model_plant FROM o JOIN work_centers w USING (work_center)
    WHERE NOT EXISTS (SELECT 1 FROM packing p WHERE p.finished_good = o.item_number AND p.plant = w.model_plant)),
c AS (SELECT *, count(*) OVER (PARTITION BY n) AS blockers FROM b)
SELECT kind, item, plant, count(DISTINCT work_order_number) AS orders, sum(pounds) AS blocked_pounds,
  coalesce(sum(pounds) FILTER (WHERE blockers = 1), 0.0) AS freed_pounds
FROM c JOIN o USING (n) GROUP BY kind, item, plant"""

ORDERS_READY_TO_PACK_SQL = f"""{_POS_WITH},
needs AS (
  SELECT a.work_order, a.finished_good, a.facility, r.component_formula, sum(a.demand_pounds * r.blend_percentage) AS pounds
  FROM accepted a JOIN recipes r USING (finished_good) WHERE r.blend_percentage IS NOT NULL GROUP BY ALL),
due AS (SELECT work_order, finished_good, facility, min(due_date) AS due_date FROM accepted GROUP BY ALL),
served AS (
  SELECT n.*, d.due_date, coalesce(b.quantity, 0.0) - (sum(pounds) OVER (
    PARTITION BY n.component_formula, n.facility ORDER BY d.due_date NULLS LAST, n.work_order, n.finished_good) - pounds) AS remaining
  FROM needs n JOIN due d USING (work_order, finished_good, facility)
  LEFT JOIN bulk b ON b.component_formula = n.component_formula AND b.facility = n.facility),
s AS (SELECT *, pounds - least(pounds, greatest(remaining, 0.0)) AS short FROM served)
SELECT work_order, finished_good, facility, any_value(due_date) AS due_date, sum(pounds) AS pounds, sum(short) AS short_pounds,
  sum(short) <= 0.01 AS ready,
  CASE WHEN sum(short) > 0.01 THEN first(component_formula ORDER BY round(short, 6) DESC, component_formula) END AS short_component
FROM s GROUP BY work_order, finished_good, facility"""

SCHEDULE_RUN_SCORECARD_SQL = f"""
WITH runs AS (SELECT run FROM schedule_bulk UNION SELECT run FROM schedule_sku UNION SELECT run FROM unpacked_backlog),
b AS (SELECT *, lag(bulk_code) OVER (PARTITION BY run, machine ORDER BY extruder_sequence, src_ord) AS before FROM schedule_bulk),
extruded AS (
  SELECT run, sum(prod_att) FILTER (WHERE bulk_code <> '0') AS pounds, count(*) FILTER (WHERE bulk_code <> before) AS changes FROM b GROUP BY run),
packed AS (
  SELECT run, sum(production_demand_pounds) AS asked, sum(demand_attained_pounds) AS pounds,
    sum(demand_attained_pounds) FILTER (WHERE {_text_day('ending_date')} > {_text_day('original_due_date')}) AS late
  FROM schedule_sku WHERE sku <> '0' GROUP BY run),
backlog AS (SELECT run, sum(amount_unpacked) AS pounds FROM unpacked_backlog GROUP BY run)
SELECT run, coalesce(e.pounds, 0.0) AS extruded_pounds, coalesce(e.changes, 0) AS changeovers, coalesce(p.asked, 0.0) AS asked_pounds,
  coalesce(p.pounds, 0.0) AS packed_pounds, coalesce(p.late, 0.0) AS late_pounds, coalesce(u.pounds, 0.0) AS backlog_pounds
FROM runs LEFT JOIN extruded e USING (run) LEFT JOIN packed p USING (run) LEFT JOIN backlog u USING (run)"""

REFERENCE_SQL["schedule_run_scorecard"] = SCHEDULE_RUN_SCORECARD_SQL
