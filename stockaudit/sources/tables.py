"""Readers for the inventory and sales tables, with their declared types.

Every reader takes a path and applies an explicit schema, so Parquet files
written with a wider or looser type fail fast instead of changing the audit's
arithmetic. Filters applied to the returned DataFrames are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.functions.checks import trim_spaces
from stockaudit.schema import (
    BATCH_RULE_GROUP,
    CATALOGUE_SCHEMA,
    CATEGORY_SCHEMA,
    SALES_DOC_SCHEMA,
    STOCK_SCHEMA,
    TARGET_SCHEMA,
)


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """Stock postings per batch line (``batch_stock``)."""
    return spark.read.schema(STOCK_SCHEMA).parquet(path)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Allowed stock categories per sales organisation, as stored."""
    return spark.read.schema(CATEGORY_SCHEMA).parquet(path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Rule catalogue, as stored."""
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(path)


def read_sales_docs(spark: SparkSession, path: str) -> DataFrame:
    """Sales document header versions (the load source)."""
    return spark.read.schema(SALES_DOC_SCHEMA).parquet(path)


def read_loaded_docs(spark: SparkSession, path: str) -> DataFrame:
    """The document load target."""
    return spark.read.schema(TARGET_SCHEMA).parquet(path)


def _equals_or_any(column: str, value: str | None) -> Column | None:
    return None if value is None else F.col(column) == F.lit(value)


def scan_stock(
    stock: DataFrame,
    material_type: str | None = None,
    sales_org: str | None = None,
) -> DataFrame:
    """The parameterised stock view: postings of one material type and one
    sales organisation, compared exactly (NULL never matches). A parameter
    left as ``None`` applies no filter."""
    for cond in (
        _equals_or_any("material_type", material_type),
        _equals_or_any("sales_org", sales_org),
    ):
        if cond is not None:
            stock = stock.where(cond)
    return stock


def filter_material(stock: DataFrame, material: str | None) -> DataFrame:
    """Restrict the audit to one material, compared exactly."""
    cond = _equals_or_any("material", material)
    return stock if cond is None else stock.where(cond)


def allowed_categories(categories: DataFrame) -> DataFrame:
    """Allowed (sales_org, stock_category) pairs trimmed of U+0020 at both
    ends; repeats are kept."""
    return categories.select(
        trim_spaces("sales_org").alias("sales_org"),
        trim_spaces("stock_category").alias("stock_category"),
    )


def rule_labels(catalogue: DataFrame, group: str = BATCH_RULE_GROUP) -> DataFrame:
    """Catalogue rows of one rule group (compared as stored), with code and
    label trimmed of U+0020; repeats are kept."""
    return catalogue.where(F.col("rule_group") == F.lit(group)).select(
        trim_spaces("rule_code").alias("rule_code"),
        trim_spaces("rule_label").alias("rule_label"),
    )


# Reference SQL (DuckDB dialect), used by the tests.

ALLOWED_CATEGORIES_CLEAN_SQL = """
SELECT trim(sales_org, ' ') AS sales_org, trim(stock_category, ' ') AS stock_category
FROM stock_categories
"""

BATCH_RULE_LABELS_SQL = """
SELECT trim(rule_code, ' ') AS rule_code, trim(rule_label, ' ') AS rule_label
FROM rule_catalogue WHERE rule_group = 'LOTE'
"""

STOCK_FOR_TYPE_AND_ORG_SQL = """
SELECT * FROM batch_stock WHERE material_type = 'TRAD' AND sales_org = 'MX10'
"""
