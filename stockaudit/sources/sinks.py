"""Writing tables: typed targets, all-or-nothing appends, truncation, and
whole-table replacement that readers see either before or after.

All tables are Parquet tables in the session catalog. Scratch data (staging
tables) lives in managed tables under ``spark.sql.warehouse.dir``; new table
versions are written under a root folder passed in or read from the
session's ``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockaudit.functions.joins import checkpoint_folder
from stockaudit.schema import TARGET_DDL

# Longest status message, as declared for the load's message variable.
MESSAGE_WIDTH = 100

# Partition column of published tables that marks empty partition values.
EMPTY_KEYS = "_empty_keys"


def quote_name(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder under which new table versions are written: ``root`` when
    given, else the session's ``spark.checkpoint.dir``. Only a local session may
    leave both out; it gets a temporary folder."""
    root = root or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_folder(spark)
    return root.rstrip("/")


def create_table(
    spark: SparkSession, name: str, ddl: str = TARGET_DDL, location: str | None = None
) -> None:
    """Create an empty typed Parquet table unless it exists. ``VARCHAR(n)``
    columns reject longer values and decimals reject overflow on insert."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({ddl}) USING parquet{where}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows and keep the schema."""
    try:
        spark.sql(f"TRUNCATE TABLE {quote_name(name)}")
    except PySparkException:
        # External tables refuse TRUNCATE; overwrite them with no rows.
        empty = spark.createDataFrame([], spark.table(name).schema)
        empty.write.insertInto(name, overwrite=True)


def append_rows(df: DataFrame, name: str) -> int:
    """Insert the rows of ``df`` by column position, without de-duplication;
    returns the number of rows written (counted during the write)."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return int(obs.get["rows"])


def refuse_trimming(df: DataFrame, name: str) -> DataFrame:
    """``df`` for an insert into ``name`` by position, failing on a value that is
    longer than its column only by trailing spaces. The insert itself would
    drop those silently."""
    declared = [r["data_type"] for r in df.sparkSession.sql(f"DESCRIBE TABLE {quote_name(name)}").collect()]
    widths = [re.fullmatch(r"(?:var)?char\((\d+)\)", t or "") for t in declared]
    columns = []
    for column, width in zip(df.columns, widths, strict=False):
        value = F.col(f"`{column}`")
        if width:
            trimmed = (F.length(value) > int(width[1])) & (F.length(F.rtrim(value)) <= int(width[1]))
            message = F.lit(f"row does not fit the target: {column} is longer than {width[1]} characters")
            value = F.when(trimmed, F.raise_error(message)).otherwise(value)
        columns.append(value.alias(column))
    return df.select(*columns)


def load_success_status(n: int) -> str:
    return f"{n} Rows affected"[:MESSAGE_WIDTH]


def load_error_status(error: BaseException) -> str:
    """``<SQLSTATE>: <error condition>`` for a Spark error; other errors
    report their class name under the generic SQLSTATE of internal errors."""
    state = cond = None
    if isinstance(error, PySparkException):
        state, cond = error.getSqlState(), error.getCondition()
    state = state or "XX000"
    cond = cond or type(error).__name__
    return f"{state}: {cond}"[:MESSAGE_WIDTH]


def status_row(spark: SparkSession, message: str) -> DataFrame:
    return spark.createDataFrame([(message,)], "message string")


def guarded_load(spark: SparkSession, df: DataFrame, name: str, checks=()) -> DataFrame:
    """Append the rows of ``df`` to table ``name`` all or nothing and return
    a one-row status (``message``) instead of raising.

    The rows are first inserted into a staging table with the target's
    declared types, so type violations and errors in the source query fail
    before the target is touched; each ``check`` (a callable taking the staged
    rows) then runs; the target gets a single append as the last step. A task
    failure in that append commits no files. The staged rows also fix which
    rows an unordered ``limit`` chose.
    """
    stage = _fresh_name("staged_load")
    try:
        spark.sql(f"CREATE TABLE {quote_name(stage)} LIKE {quote_name(name)} USING parquet")
        n = append_rows(refuse_trimming(df, name), stage)
        staged = spark.table(stage)
        for check in checks:
            check(staged)
        append_rows(staged, name)
        message = load_success_status(n)
    except Exception as error:  # every error becomes a status row
        message = load_error_status(error)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(stage)}")
    return status_row(spark, message)


def reload_table(spark: SparkSession, df: DataFrame, name: str, n: int = 10) -> DataFrame:
    """Empty table ``name`` (it stays empty if the load fails), then load
    ``n`` rows of ``df`` (any ``n``, no order) under the guard."""
    truncate_table(spark, name)
    return guarded_load(spark, df.limit(n), name)


def new_location(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{scratch_root(spark, root)}/{name}/version-{uuid.uuid4().hex}"


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Replace the contents of table ``name`` with ``df`` (which may read
    the table itself).

    The rows are written to a new folder first; only when that write has
    committed is the table pointed at it, in one catalog update. Readers see
    the previous contents until then, and a failed or stopped run leaves them
    intact. Earlier folders stay on storage for the retention policy.
    """
    location = new_location(spark, name, root)
    df.write.format("parquet").mode("errorifexists").save(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {quote_name(name)}")
    return spark.table(name)


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish ``df`` as the new version of the dataset ``name``.

    Each run writes a new folder (partitioned by ``partition_by``, with the
    declared column types), registers it as a table of its own and, once
    that is complete, repoints the view ``name`` at it in one catalog
    update. Readers of ``name`` see the previous version or this one, never
    a mix; a failed or stopped run leaves the previous version in place; a
    rerun replaces rather than appends.

    Folder names can't tell ``''`` from NULL. So one more partition column says
    which partition values were ``''``, and the view restores them in a branch
    of its own, where filters still choose partitions.
    """
    location = new_location(spark, name, root)
    version = f"{name}__{location.rsplit('-', 1)[-1]}"
    keys, fields = list(partition_by or []), list(df.schema.fields)
    texts = [k for k in keys if df.schema[k].dataType.typeName() == "string"]
    if keys:
        flags = F.concat(F.lit("empty"), *(F.when(F.col(k) == "", "1").otherwise("0") for k in texts))
        df = df.withColumn(EMPTY_KEYS, flags).hint("rebalance", *keys)
        fields.append(df.schema[EMPTY_KEYS])
        keys.append(EMPTY_KEYS)
    writer = df.write.format("parquet").mode("errorifexists")
    (writer.partitionBy(*keys) if keys else writer).save(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f" PARTITIONED BY ({', '.join(keys)})" if keys else ""
    spark.sql(f"CREATE TABLE {quote_name(version)} ({cols}) USING parquet{parts} LOCATION '{location}'")
    columns = [f.name for f in fields if f.name != EMPTY_KEYS]
    select = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {quote_name(version)}"
    if keys:
        spark.sql(f"ALTER TABLE {quote_name(version)} RECOVER PARTITIONS")
        whole = f"empty{'0' * len(texts)}"
        restored = ", ".join(
            f"IF(substr({EMPTY_KEYS}, {6 + texts.index(c)}, 1) = '1', '', `{c}`) AS `{c}`" if c in texts else f"`{c}`"
            for c in columns
        )
        select += (
            f" WHERE {EMPTY_KEYS} = '{whole}' UNION ALL SELECT {restored} FROM {quote_name(version)}"
            f" WHERE {EMPTY_KEYS} <> '{whole}'"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {select}")
    return spark.table(name)


# Reference SQL (DuckDB dialect), used by the tests: the status of loading the
# fitting sales document rows.

GUARDED_DOC_LOAD_SQL = """
SELECT CAST(COUNT(*) AS VARCHAR) || ' Rows affected' AS message FROM sales_docs
WHERE (doc_id IS NULL OR length(doc_id) <= 10) AND (doc_date IS NULL OR length(doc_date) <= 8)
  AND (sales_org IS NULL OR length(sales_org) <= 4)
  AND (amount IS NULL OR abs(amount) < 100000000000)
"""
