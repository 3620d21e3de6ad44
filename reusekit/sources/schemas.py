"""Declared schemas of the planner's input tables.

Every reader validates the stored columns against these before a query runs, so a
type drift in an upstream extract fails loudly instead of silently changing sums.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
FLAG = T.IntegerType()
QTY = T.DecimalType(18, 4)
TEXT = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM_MASTER = _struct(
    ("company_item_id", ID),
    ("item_id", ID),
    ("item_code", ID),
    ("company_id", ID),
    ("description", TEXT),
    ("status", FLAG),
    ("planning_id", ID),
    ("phantom", FLAG),
    ("item_type", TEXT),
    ("base_company_item_id", ID),
    ("updated_at", TS),
)

ITEM_VARIANTS = _struct(
    ("variant_id", ID),
    ("company_item_id", ID),
    ("variant_desc", TEXT),
)

ITEM_ATTRIBUTES = _struct(
    ("item_id", ID),
    ("attribute_id", ID),
    ("attribute_name", TEXT),
    ("attribute_value", TEXT),
)

PLAN_ENTRIES = _struct(
    ("planning_id", ID),
    ("variant_id", ID),
    ("entry_type", TEXT),
    ("qty", QTY),
    ("entered_at", TS),
)

STOCK_MOVES = _struct(
    ("move_id", ID),
    ("company_id", ID),
    ("item_id", ID),
    ("variant_id", ID),
    ("moved_at", TS),
    ("recorded_at", TS),
    ("qty", QTY),
)

BOM_LINES = _struct(
    ("line_id", ID),
    ("request_id", ID),
    ("customer_id", ID),
    ("parent_company_item_id", ID),
    ("child_company_item_id", ID),
    ("child_variant_id", ID),
    ("qty", QTY),
)

WORK_ORDERS = _struct(
    ("order_id", ID),
    ("order_no", ID),
    ("planning_id", ID),
    ("variant_id", ID),
    ("qty", QTY),
    ("sales_order_id", ID),
    ("customer_id", ID),
    ("routing_operations", T.ArrayType(ID, True)),
    ("created_at", TS),
)

SHIPMENT_ORDERS = _struct(
    ("shipment_id", ID),
    ("shipment_no", ID),
    ("order_id", ID),
    ("loaded_at", TS),
)

PROCESSED_SHIPMENTS = _struct(
    ("shipment_no", ID),
    ("recorded_at", TS),
)

REVIEW_DECISIONS = _struct(
    ("request_id", ID),
    ("item_code", ID),
    ("variant_id", ID),
    ("decision", TEXT),
    ("decided_at", TS),
)

DRAWINGS = _struct(
    ("path", TEXT),
    ("size_bytes", ID),
    ("modified_at", TS),
)

NC_PROGRAMS = _struct(
    ("program_id", ID),
    ("program_name", TEXT),
    ("program_text", TEXT),
)

REQUESTS = _struct(
    ("request_id", ID),
    ("customer_id", ID),
    ("requested_at", TS),
)

PROPOSAL_HISTORY = _struct(
    ("proposal_id", ID),
    ("run_at", TS),
    ("request_id", ID),
    ("item_code", ID),
    ("variant_id", ID),
    ("qty", ID),
    ("kind", TEXT),
    ("sub_item_code", ID),
    ("sub_variant_id", ID),
    ("sub_net", QTY),
)

PRODUCT_STRUCTURE = _struct(
    ("structure_id", ID),
    ("parent_company_item_id", ID),
    ("child_company_item_id", ID),
    ("qty_per", QTY),
)

SHAPE_PROGRAMS = _struct(
    ("program_id", ID),
    ("item_code", ID),
    ("program_text", TEXT),
)

SCHEMAS: dict[str, T.StructType] = {
    "item_master": ITEM_MASTER,
    "item_variants": ITEM_VARIANTS,
    "item_attributes": ITEM_ATTRIBUTES,
    "plan_entries": PLAN_ENTRIES,
    "stock_moves": STOCK_MOVES,
    "bom_lines": BOM_LINES,
    "work_orders": WORK_ORDERS,
    "shipment_orders": SHIPMENT_ORDERS,
    "processed_shipments": PROCESSED_SHIPMENTS,
    "review_decisions": REVIEW_DECISIONS,
    "drawings": DRAWINGS,
    "nc_programs": NC_PROGRAMS,
    "requests": REQUESTS,
    "proposal_history": PROPOSAL_HISTORY,
    "product_structure": PRODUCT_STRUCTURE,
    "shape_programs": SHAPE_PROGRAMS,
}
