"""Default parameters of the planner's analyses."""

from __future__ import annotations

import datetime as dt

# Point in time at which stock on hand is netted.
AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
# Earlier point in time that surplus is compared with.
COMPARED_WITH = dt.datetime(2025, 12, 1, 0, 0, 0)
# Stock is netted for one company.
COMPANY_ID = 1
# Shipments at or below this number are history and never re-checked.
MIN_SHIPMENT_NO = 436000
# Similar items lie strictly within this orientation-free distance (millimetres).
RADIUS = 1
# At most this many similar candidates per requested item, before stock is looked at.
K = 10
# Search radii tried in turn by the widening similarity search.
WIDENING_RADII = (1, 21, 41, 61, 81, 101)
# Planning entry types: customer and internal demand, and open work orders.
DEMAND_TYPES = ("DC", "DD")
CUSTOMER_DEMAND_TYPES = ("DC",)
SUPPLY_TYPES = ("OFA", "OFM")
# Attribute-name fragments that mark the three measures of a part.
AXIS_PATTERNS = ("MEDIDA_X", "MEDIDA_Y", "MEDIDA_Z")
