"""The shop's data model: table schemas, enum values, keys and tenant ownership.

Everything that scoping, checks and I/O need to know about the tables lives
here as plain data, so the operators also work on other schemas that follow
the same conventions (an ``id`` primary key, a nullable ``tenant_id``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the category enum, in declaration (sort) order.
CATEGORIES = [
    "Apparel",
    "Footwear",
    "Sportswear",
    "Traditional",
    "Formal Wear",
    "Accessories",
    "Watches & Jewelry",
    "Luggage",
    "Cosmetics",
]

# Allowed values of the gender enum, in declaration order.
GENDERS = ["male", "female", "unisex"]

MONEY = T.DecimalType(19, 2)
RANGE = T.StructType(
    [T.StructField("lo", T.IntegerType()), T.StructField("hi", T.IntegerType())]
)


def _audit() -> list[T.StructField]:
    return [
        T.StructField("created", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
    ]


def _schema(*fields: tuple[str, T.DataType], audit: bool = False, tenant: bool = False) -> T.StructType:
    cols = [T.StructField(n, t) for n, t in fields]
    if audit:
        cols += _audit()
    if tenant:
        cols.append(T.StructField("tenant_id", T.IntegerType()))
    return T.StructType(cols)


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "tenants": T.StructType(
        [
            T.StructField("id", I),
            T.StructField("key", S),
            T.StructField("name", S),
            T.StructField("slug", S),
            T.StructField("domain", S),
            *_audit(),
            T.StructField("active", B),
        ]
    ),
    "colors": _schema(("id", L), ("name", S), ("rgb", S)),
    "sizes": _schema(
        ("id", L), ("gender", S), ("category", S), ("size", S),
        ("size_us", RANGE), ("size_uk", RANGE), ("size_eu", RANGE),
    ),
    "brands": _schema(("id", L), ("name", S), ("slugname", S), ("icon", T.BinaryType()), tenant=True),
    "products": _schema(
        ("id", L), ("name", S), ("labelid", L), ("category", S), ("gender", S),
        ("currentlyactive", B), audit=True, tenant=True,
    ),
    "articles": _schema(
        ("id", L), ("productid", L), ("ean", S), ("colorid", L), ("sizeid", L),
        ("description", S), ("originalprice", MONEY), ("reducedprice", MONEY),
        ("taxrate", T.DecimalType(9, 4)), ("discountinpercent", I),
        ("currentlyactive", B), audit=True, tenant=True,
    ),
    "stock": _schema(("id", L), ("articleid", L), ("count", I), audit=True),
    "shoppers": _schema(
        ("id", L), ("firstname", S), ("lastname", S), ("gender", S), ("email", S),
        ("dateofbirth", T.DateType()), ("currentaddressid", L), audit=True, tenant=True,
    ),
    "addresses": _schema(
        ("id", L), ("customerid", L), ("firstname", S), ("lastname", S),
        ("address1", S), ("address2", S), ("city", S), ("zip", S), audit=True,
    ),
    "shop_orders": _schema(
        ("id", L), ("customerid", L), ("ordertimestamp", T.TimestampType()),
        ("shippingaddressid", L), ("total", MONEY), ("shippingcost", MONEY),
        audit=True, tenant=True,
    ),
    "order_positions": _schema(
        ("id", L), ("orderid", L), ("articleid", L), ("amount", T.ShortType()),
        ("price", MONEY), audit=True,
    ),
    "stock_movements": _schema(("id", L), ("articleid", L), ("kind", S), ("quantity", I), ("moved", T.TimestampType())),
    "dump_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
}

# The shop tables in load order; dump_lines is raw input, not part of a dataset.
SHOP_TABLES = [
    "tenants", "colors", "sizes", "brands", "products", "articles", "stock",
    "shoppers", "addresses", "shop_orders", "order_positions",
]

# Shared lookups every tenant sees in full.
SHARED_TABLES = ["tenants", "colors", "sizes"]

# Tables with their own tenant_id column.
TENANT_KEYED = ["brands", "products", "articles", "shoppers", "shop_orders"]

# The eight tables restricted by tenant, and how each one's owner is found:
# either its own tenant_id ("direct"), or a foreign key to a scoped parent.
# Articles follow their product even though they carry a tenant_id.
PROTECTED_TABLES = [
    "brands", "products", "articles", "stock", "shoppers", "addresses",
    "shop_orders", "order_positions",
]
OWNERSHIP: dict[str, tuple[str, str] | None] = {
    "brands": None,
    "products": None,
    "shoppers": None,
    "shop_orders": None,
    "articles": ("productid", "products"),
    "stock": ("articleid", "articles"),
    "addresses": ("customerid", "shoppers"),
    "order_positions": ("orderid", "shop_orders"),
}

# Declared foreign keys: (child table, column, parent table); all point at the parent's id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("products", "labelid", "brands"),
    ("articles", "productid", "products"),
    ("articles", "colorid", "colors"),
    ("articles", "sizeid", "sizes"),
    ("stock", "articleid", "articles"),
    ("shoppers", "currentaddressid", "addresses"),
    ("addresses", "customerid", "shoppers"),
    ("shop_orders", "customerid", "shoppers"),
    ("shop_orders", "shippingaddressid", "addresses"),
    ("order_positions", "orderid", "shop_orders"),
    ("order_positions", "articleid", "articles"),
    ("brands", "tenant_id", "tenants"),
    ("products", "tenant_id", "tenants"),
    ("articles", "tenant_id", "tenants"),
    ("shoppers", "tenant_id", "tenants"),
    ("shop_orders", "tenant_id", "tenants"),
]

# Tables whose stored rows may repeat: rows with equal id are identical copies.
REPEATING_TABLES = ["shop_orders", "order_positions", "stock_movements"]

# Enum columns checked against their value lists.
ENUM_COLUMNS: list[tuple[str, str, list[str]]] = [
    ("products", "category", CATEGORIES),
    ("products", "gender", GENDERS),
    ("sizes", "category", CATEGORIES),
    ("sizes", "gender", GENDERS),
    ("shoppers", "gender", GENDERS),
]

# Columns that must be filled once the data is migrated to the tenant layout.
REQUIRED_AFTER_MIGRATION: list[tuple[str, str]] = [
    ("tenants", "id"), ("tenants", "key"), ("tenants", "name"), ("tenants", "slug"),
    ("brands", "id"), ("brands", "tenant_id"),
    ("products", "id"), ("products", "tenant_id"),
    ("articles", "id"), ("articles", "tenant_id"),
    ("shoppers", "id"), ("shoppers", "tenant_id"),
    ("shop_orders", "id"), ("shop_orders", "tenant_id"),
]

# Unique columns besides every table's id.
UNIQUE_COLUMNS: list[tuple[str, str]] = [("tenants", "key"), ("tenants", "slug")]

# Export table names (as written in text-copy blocks) and our table names.
EXPORT_NAMES: dict[str, str] = {
    "customer": "shoppers",
    "address": "addresses",
    "labels": "brands",
    "order": "shop_orders",
    "order_positions": "order_positions",
}

# Column names used by the exports that differ from ours.
EXPORT_COLUMN_ALIASES: dict[str, dict[str, str]] = {
    "shop_orders": {"customer": "customerid"},
    "articles": {"size": "sizeid"},
}
