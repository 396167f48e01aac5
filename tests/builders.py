"""Small made-up inputs for the tests."""

from __future__ import annotations

from decimal import Decimal

from stockaudit.schema import CATALOGUE_SCHEMA, CATEGORY_SCHEMA, DIMS, QTYS, STOCK_SCHEMA

# Defaults of a stock row in the golden cases; each case lists its changes.
DEFAULT_ROW = {
    "material_type": "PROD",
    "sales_org": "1000",
    "plant": "P1",
    "batch": "L1N1",
    "deletion_flag": "",
    "grid_value": "AZ30",
    "stock_category": "NAC1",
    "created_on": "20180101",
    "created_by": "USER0",
    "changed_by": "",
    "storage_location": "0001",
    "valuation_type": "30",
    "qty_01": Decimal("5"),
}

# Allowed categories of the golden cases (padding on purpose).
GOLDEN_CATEGORIES = [("1000", "NAC1"), ("2000", "NAC1"), (" 2000", " EXP2 "), ("3000", "1003")]

# Rule catalogue with padded code and label, and a row of another group.
CATALOGUE = [
    ("LOTE", "1", "Invalid batch, unblocked, no stock"),
    ("LOTE", "2", "Invalid batch, blocked, with stock"),
    ("LOTE", " 3 ", " Invalid batch, unblocked, with stock "),
    ("LOTE", "4", "Valid batch, blocked, with stock"),
    ("LOTE", "5", "Several batches in one stock category"),
    ("LOTE", "6", "No batch in an allowed stock category"),
    ("LOTE", "7", "Grid value differs from valuation type"),
    ("LOTE", "8", "Stock category not allowed"),
    ("OTHER", "1", "Not a batch rule"),
]


def stock_row(material: str, entry_id: int = 0, **changes) -> tuple:
    row = {"material": material, **DEFAULT_ROW, **changes}
    values = [entry_id]
    values += [row.get(c) for c in DIMS]
    values += [row.get(q, Decimal("0")) for q in QTYS]
    values += [row.get("posted_at"), row.get("extracted_at")]
    return tuple(values)


def stock_df(spark, rows):
    return spark.createDataFrame(rows, STOCK_SCHEMA)


def categories_df(spark, rows=GOLDEN_CATEGORIES):
    return spark.createDataFrame(rows, CATEGORY_SCHEMA)


def catalogue_df(spark, rows=CATALOGUE):
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)
