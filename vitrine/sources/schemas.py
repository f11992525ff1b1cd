"""Declared schemas of the sales tables and of the listing documents.

The sales schema records, per table, the key, the columns that may be null,
the declared text widths (``varchar(n)``) and the references between tables.
The audits and the typed table load are driven by these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("address_extra", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("customer_type", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_path", T.StringType()),
])

ITEM_VERSIONS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("withdrawn_at", TS),
    T.StructField("category_id", T.LongType()),
    T.StructField("updated_at", TS),
])

PURCHASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("buyer_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("ordered_at", TS),
    T.StructField("shipped_at", TS),
    T.StructField("status", T.StringType()),
    T.StructField("cancelled_at", TS),
])

# The current-item table: an item version without its update time.
CURRENT_ITEMS = T.StructType([f for f in ITEM_VERSIONS.fields if f.name != "updated_at"])

SALES_SCHEMAS = {
    "shoppers": SHOPPERS,
    "item_versions": ITEM_VERSIONS,
    "categories": CATEGORIES,
    "purchases": PURCHASES,
}

# Primary keys.  item_versions is a change log: many rows per item_id.
PRIMARY_KEYS = {
    "shoppers": "customer_id",
    "categories": "category_id",
    "purchases": "order_id",
}

# Columns allowed to be null; every other column is required.
NULLABLE = {
    "shoppers": (),
    "item_versions": ("withdrawn_at",),
    "categories": ("parent_id",),
    "purchases": ("shipped_at", "cancelled_at"),
}

# Declared text widths, varchar(n), counted in characters.
TEXT_WIDTHS = {
    "shoppers": {
        "first_name": 50, "last_name": 50, "gender": 15, "tax_id": 11,
        "email": 50, "phone": 15, "street": 100, "address_extra": 20,
        "district": 50, "postal_code": 8, "city": 30, "state": 30,
        "customer_type": 20,
    },
    "item_versions": {
        "item_name": 50, "brand": 50, "description": 200, "status": 10,
    },
    "categories": {},
    "purchases": {},
}

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("purchases", "item_id", "item_versions", "item_id"),
    ("purchases", "buyer_id", "shoppers", "customer_id"),
    ("purchases", "seller_id", "shoppers", "customer_id"),
    ("item_versions", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
)


def required_columns(table: str) -> list[str]:
    return [f.name for f in SALES_SCHEMAS[table].fields if f.name not in NULLABLE[table]]


# Listing documents as the listing detail API returns them (only the fields
# the jobs use; unknown fields are ignored when parsing).
LOCATION = T.StructType([
    T.StructField("city", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("state", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("country", T.StructType([T.StructField("name", T.StringType())])),
])

ATTRIBUTE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value_name", T.StringType()),
])

LISTING_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("base_price", MONEY),
    T.StructField("original_price", MONEY),
    T.StructField("location", LOCATION),
    T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
])

# The flat listing export: one clean, wide row per listing.
FLAT_LISTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("base_price", MONEY),
    T.StructField("original_price", MONEY),
    T.StructField("city_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("fipe_price", MONEY),
    T.StructField("kilometers", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("transmission", T.StringType()),
    T.StructField("vehicle_year", T.StringType()),
    T.StructField("transmission_type", T.StringType()),
])

LISTING_EXPORT = T.StructType([T.StructField("row_index", T.LongType())] + FLAT_LISTING.fields)

# Yearly indicator series, typed.
INDICATOR = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DecimalType(28, 9)),
])

SEARCH_SPEC = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("q", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("limit", T.IntegerType()),
])
