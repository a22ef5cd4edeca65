"""Declared schemas of the raw tables.

Types are declared rather than inferred: inference would turn zip codes with a
leading zero into numbers and would read timestamps in the session zone.
Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SHOPPERS = _schema(
    "customer_id string, first_name string, last_name string, email string, phone string, "
    "address string, city string, state string, zip_code string, join_date date, "
    "loyalty_tier string, segment string, credit_score bigint"
)

PRODUCTS = _schema(
    "product_id string, sku string, name string, category string, subcategory string, "
    "brand string, cost_price double, selling_price double, weight double, created_at date, "
    "is_active boolean, inventory_qty bigint"
)

SHOP_ORDERS = _schema(
    "order_id string, customer_id string, is_guest boolean, order_date timestamp_ntz, "
    "status string, total_amount double, shipping_address string, shipping_city string, "
    "shipping_state string, shipping_zip string, payment_method string, "
    "payment_status string, shipping_cost double, landing_day date"
)

ORDER_LINES = _schema(
    "order_item_id string, order_id string, product_id string, quantity double, "
    "unit_price double, discount_pct double, total_price double, return_status string, "
    "return_reason string, landing_day date"
)

STOCK_MOVES = _schema(
    "movement_id string, product_id string, movement_date timestamp_ntz, quantity bigint, "
    "movement_type string, reference_id string, notes string, landing_day date"
)

DEPOT_MOVES = _schema(
    "movement_id string, product_id string, movement_date timestamp_ntz, quantity bigint, "
    "movement_type string, landing_day date"
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "stock_moves": STOCK_MOVES,
    "depot_moves": DEPOT_MOVES,
}

# The transaction tables arrive in daily drops; each row names its drop day.
TRANSACTION_TABLES = ("shop_orders", "order_lines", "stock_moves")


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema minus the named fields."""
    return T.StructType([f for f in schema.fields if f.name not in names])
