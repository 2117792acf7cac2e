"""Schemas for the shop's tables and feeds: columns, types and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Setting ``parent`` makes it a foreign key."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: Table | None = None
    default: str | Decimal | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        """The columns as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# Allowed values for the three enum columns in the shop's database.
GENDERS = ("Male", "Female", "Other")
SEGMENTS = ("Consumer", "Corporate", "Home Office")
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")

CUSTOMERS = Table(
    "shop_customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", "string", required=True, max_length=100),
        Field("email", "string", max_length=150),
        Field("gender", "string", allowed=GENDERS),
        Field("age", "int"),
        Field("city", "string", max_length=100),
        Field("state", "string", max_length=100),
        Field("country", "string", max_length=100, default="India"),
        Field("segment", "string", allowed=SEGMENTS),
        Field("join_date", "date"),
    ),
)

PRODUCTS = Table(
    "shop_products",
    (
        Field("product_id", "string", max_length=20),
        Field("product_name", "string", required=True, max_length=200),
        Field("category", "string", max_length=100),
        Field("sub_category", "string", max_length=100),
        Field("brand", "string", max_length=100),
        Field("cost_price", "decimal(10,2)"),
        Field("selling_price", "decimal(10,2)"),
    ),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", "string", max_length=20),
        Field("customer_id", "bigint", parent=CUSTOMERS),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        Field("ship_mode", "string", allowed=SHIP_MODES),
        Field("region", "string", max_length=50),
    ),
)

ITEMS = Table(
    "order_items",
    (
        Field("item_id", "bigint"),
        Field("order_id", "string", max_length=20, parent=ORDERS),
        Field("product_id", "string", max_length=20, parent=PRODUCTS),
        Field("quantity", "int"),
        Field("unit_price", "decimal(10,2)"),
        Field("discount", "decimal(4,2)", default=Decimal("0.00")),
    ),
)

RETURNS = Table(
    "order_returns",
    (
        Field("return_id", "bigint"),
        Field("order_id", "string", max_length=20, parent=ORDERS),
        Field("return_date", "date"),
        Field("reason", "string", max_length=200),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS, RETURNS)

ORDER_UPDATES = Table(
    "order_updates",
    (
        Field("update_id", "bigint"),
        Field("order_id", "string"),
        Field("change_type", "string"),
        Field("changed_at", "timestamp"),
        Field("received_at", "timestamp"),
        *ORDERS.fields[1:],
    ),
)

CUSTOMER_INTAKE = Table(
    "customer_intake",
    (
        Field("intake_id", "bigint"),
        *(Field(name, "string") for name in CUSTOMERS.columns[1:]),
    ),
)

ITEM_INTAKE = Table(
    "item_intake", (Field("intake_id", "bigint"), Field("line", "string"))
)

# Entry timestamp for each line item. Some items have no row here, or a null timestamp.
ITEM_ENTRIES = Table(
    "item_entries", (Field("item_id", "bigint"), Field("entered_at", "timestamp"))
)
