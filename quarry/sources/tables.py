"""Reading and writing stored tables: Parquet by path, CSV, and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table by path."""
    return spark.read.format(fmt).load(path)


def scan_named(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace whatever table is stored at ``path`` with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Timestamps in CSV copies keep microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row and no index column, replacing the target.
    Leading and trailing spaces of text are kept and timestamps keep microseconds,
    so reading the copy back with the same schema gives the same rows."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def read_csv_named(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV whose columns are given by an explicit schema, matched by position.

    Names may hold spaces; nothing is inferred.
    """
    return (spark.read.schema(schema).option("header", header).option("enforceSchema", True)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row and inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def publish_table(spark: SparkSession, df: DataFrame, qualified_name: str, path: str,
                  fmt: str = "parquet", properties: dict[str, str] | None = None) -> DataFrame:
    """Create the schema if missing, store ``df`` at ``path`` as the external table
    ``qualified_name`` (failing if the name exists) and list the schema's tables."""
    schema, _, table = qualified_name.rpartition(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    if spark.catalog.tableExists(qualified_name):
        raise ValueError(f"table {qualified_name} already exists")
    df.write.format(fmt).mode("errorifexists").option("path", path).saveAsTable(qualified_name)
    if properties:
        props = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_ident(qualified_name)} SET TBLPROPERTIES ({props})")
    return spark.sql(f"SHOW TABLES IN `{schema}`") if schema else spark.sql("SHOW TABLES")


def replace_published(spark: SparkSession, df: DataFrame, qualified_name: str, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the new folder ``path`` and point the external table at it. ``df``
    may read the table itself; readers see either the old rows or the new ones."""
    df.write.format(fmt).mode("errorifexists").save(path)
    spark.sql(f"ALTER TABLE {_ident(qualified_name)} SET LOCATION '{_quote(path)}'")
    spark.catalog.refreshTable(qualified_name)


def table_properties(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(qualified_name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _quote(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")
