"""Column lists, keys and declared types of the inventory and sales tables.

A *stock line* is one distinct combination of the thirteen text columns in
``DIMS``; the audit sums the thirteen quantity buckets in ``QTYS`` per line.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen text columns that identify a stock line, in output order.
DIMS = [
    "material",
    "material_type",
    "sales_org",
    "plant",
    "batch",
    "deletion_flag",
    "grid_value",
    "stock_category",
    "created_on",
    "created_by",
    "changed_by",
    "storage_location",
    "valuation_type",
]

# The thirteen stock buckets (unrestricted, in transfer, in inspection, ...).
QTYS = [f"qty_{i:02d}" for i in range(1, 14)]

# Parts of the slot key, concatenated without a separator.
SLOT_PARTS = ["material", "grid_value", "stock_category"]

# Columns compared one by one when matching a line against malformed lines.
BATCH_KEY = ["material", "grid_value", "stock_category", "batch"]

# Columns on which an expected category is matched against existing stock.
COVERAGE_KEY = ["material", "sales_org", "grid_value", "stock_category"]

# Batch-level columns that a missing-category finding fills with ''.
BATCH_LEVEL_DIMS = [
    "batch",
    "deletion_flag",
    "created_on",
    "created_by",
    "changed_by",
    "storage_location",
    "valuation_type",
]

QTY_TYPE = T.DecimalType(13, 3)
SUM_TYPE = T.DecimalType(23, 3)

STOCK_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in DIMS]
    + [T.StructField(c, QTY_TYPE) for c in QTYS]
    + [
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("sales_org", T.StringType()),
        T.StructField("stock_category", T.StringType()),
    ]
)

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("rule_group", T.StringType()),
        T.StructField("rule_code", T.StringType()),
        T.StructField("rule_label", T.StringType()),
    ]
)

SALES_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc_date", T.StringType()),
        T.StructField("sales_org", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

# The document load target as stored in Parquet.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc_date", T.StringType()),
        T.StructField("sales_org", T.StringType()),
        T.StructField("amount", T.DecimalType(13, 2)),
    ]
)

# Declared widths of the target's text columns and the amount's precision.
TARGET_WIDTHS = {"doc_id": 10, "doc_date": 8, "sales_org": 4}
TARGET_AMOUNT_TYPE = T.DecimalType(13, 2)
TARGET_DDL = (
    "doc_id VARCHAR(10), doc_date VARCHAR(8), sales_org VARCHAR(4), "
    "amount DECIMAL(13,2)"
)

# Audit rule codes, as text, in report order.
RULE_CODES = [str(i) for i in range(1, 9)]

# Catalogue group whose rows label the batch rules, compared as stored.
BATCH_RULE_GROUP = "LOTE"
