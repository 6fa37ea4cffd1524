"""Customer feature tables: bronze ingest, the keyed churn feature table with a
quarantine for bad keys, and merging attribute changes into a keyed table.

Key validation and merging are aggregations keyed by ``customerID`` with map-side
partial aggregation, so a customer with millions of repeated rows is collapsed
before the shuffle. Where rows must be joined back to their key's conflict check,
the check table has one row per key and AQE's skew-join handling splits a hot key's
partition instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encoding as enc
from quarry.plans.features import SUFFIX, subscribers, text_columns
from quarry.session import unique_name, work_dir
from quarry.sources.tables import overwrite_table, publish_table, replace_published, read_csv_inferred, scan_path

KEY = "customerID"
LABEL = "Churn"
# Customer attributes kept in the keyed attribute table, in stored order.
ATTRIBUTES = ["gender", "Contract", "PaymentMethod", "MonthlyCharges", "tenure"]
# Customer looked up after a merge when no key is given.
CANARY_KEY = "QA-CANARY-0001"
FEATURE_TABLE_DESCRIPTION = "Churn features per customer: numeric columns and frequency-ranked text codes, no label"


# --- bronze ---------------------------------------------------------------------

def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw customer export as delivered: CSV with a header row and inferred
    types, or a self-describing format (Parquet) read with its own schema."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv_inferred(spark, path)
    return scan_path(spark, path)


def ingest_bronze(spark: SparkSession, export: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``export`` unchanged at ``path`` as the table ``name`` (schema created if
    missing; fails, writing nothing, if the name exists). Returns the schema's table
    listing."""
    return publish_table(spark, export, name, path)


def churn_ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the customer export as a new bronze table and return the stored rows."""
    name = unique_name("churn.bronze")
    ingest_bronze(spark, read_export(spark, f"{sf_dir.rstrip('/')}/subscribers.parquet"), name,
                  work_dir(spark, "bronze"))
    return spark.table(name)


# --- keyed feature table with quarantine --------------------------------------------

def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: exact repeated rows count once; a key whose
    remaining rows still differ, and a NULL key, send all their rows to quarantine.
    Accepted has one row per key."""
    distinct = df.distinct()
    checks = (distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, (F.col("_rows") > 1).alias("_conflict")))
    checked = distinct.join(checks, key, "left").withColumn(
        "_conflict", F.coalesce(F.col("_conflict"), F.lit(True)) | F.col(key).isNull())
    return (checked.where(~F.col("_conflict")).drop("_conflict"),
            checked.where(F.col("_conflict")).drop("_conflict"))


def feature_columns(bronze: DataFrame) -> list[str]:
    numeric = [c for c in bronze.columns if c not in text_columns(bronze)]
    coded = [f"{c}{SUFFIX}" for c in text_columns(bronze) if c not in (KEY, LABEL)]
    return [KEY, *numeric, *coded]


def create_feature_table(spark: SparkSession, bronze: DataFrame, name: str, path: str,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Encode ``bronze`` (codes fitted on every bronze row), keep the label-free
    feature columns of accepted keys, and create the table ``name`` at ``path`` with
    its primary key and description; conflicting and NULL keys are written to
    ``quarantine_path``. Returns ``(features, quarantine)`` as stored."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    text = [c for c in text_columns(bronze) if c != KEY]
    codes = enc.frequency_codes(bronze, text)
    encoded = enc.apply_codes(bronze, codes, text, SUFFIX)
    accepted, quarantined = split_by_key(encoded, KEY)
    overwrite_table(quarantined, quarantine_path)
    publish_table(spark, accepted.select(*feature_columns(bronze)), name, path,
                  properties={"primary_key": KEY, "comment": FEATURE_TABLE_DESCRIPTION})
    return spark.table(name), spark.read.parquet(quarantine_path)


def churn_feature_table_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored churn feature table: one row per valid customer, no label."""
    base = work_dir(spark, "churn-features")
    features, _ = create_feature_table(spark, subscribers(spark, sf_dir), unique_name("churn.features"),
                                       f"{base}/table", f"{base}/quarantine")
    return features


def _feature_table_sql() -> str:
    from quarry.plans.features import _CODES_SQL, SUBSCRIBER_NUMERIC, SUBSCRIBER_TEXT, _code_expr

    coded = [c for c in SUBSCRIBER_TEXT if c not in (KEY, LABEL)]
    return _CODES_SQL + f""",
d AS (SELECT DISTINCT * FROM subscribers),
ok AS (SELECT "{KEY}" FROM d WHERE "{KEY}" IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT s."{KEY}", {", ".join(f's."{c}"' for c in SUBSCRIBER_NUMERIC)}, {", ".join(_code_expr(c) for c in coded)}
FROM d s JOIN ok USING ("{KEY}")"""


CHURN_FEATURE_TABLE_CREATE_SQL = _feature_table_sql()


# --- merging attribute changes ---------------------------------------------------------

def attribute_table(bronze: DataFrame) -> DataFrame:
    """One row per customer whose export rows agree (after exact repeats count
    once), with the stored attributes."""
    accepted, _ = split_by_key(bronze, KEY)
    return accepted.select(KEY, *ATTRIBUTES)


def latest_values(changes: DataFrame, key: str, attributes: Sequence[str],
                  order: Sequence[str] = ("updated_at", "update_id")) -> DataFrame:
    """Per key, each attribute's value from the last change (by ``order``) that
    carries it, or NULL if none does. Exact repeated changes count once (they
    cannot change a last value). A max over ``(order..., value)`` structs with
    NULL values skipped: partial aggregation on the map side, no sort of a key's
    changes."""
    aggs = []
    for a in attributes:
        carried = F.when(F.col(a).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(a).alias("v")))
        aggs.append(F.max(carried).getField("v").alias(a))
    return changes.groupBy(key).agg(*aggs)


def merge_changes(table: DataFrame, changes: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Upsert: matching keys take each attribute's latest carried value and keep the
    old one where no change carries it; new keys are inserted."""
    latest = latest_values(changes, key, attributes)
    merged = table.alias("o").join(latest.alias("c"), key, "full_outer")
    return merged.select(key, *[F.coalesce(F.col(f"c.{a}"), F.col(f"o.{a}")).alias(a) for a in attributes])


def reject_null_keys(changes: DataFrame, key: str) -> None:
    """A change batch with a NULL key cannot be merged; fail before writing."""
    if changes.where(F.col(key).isNull()).limit(1).count():
        raise ValueError(f"change batch has rows with a NULL {key}")


def upsert(spark: SparkSession, name: str, changes: DataFrame, path: str, key: str = KEY,
           attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Merge ``changes`` into the stored table ``name``; returns the merged table.

    The merged rows are written to the new folder ``path`` before the table points
    there, so a failed merge leaves the table as it was."""
    reject_null_keys(changes, key)
    replace_published(spark, merge_changes(spark.table(name), changes, key, attributes), name, path)
    return spark.table(name)


def lookup(table: DataFrame, key_value: str, key: str = KEY) -> DataFrame:
    """The stored rows whose key equals ``key_value`` exactly."""
    return table.where(F.col(key) == F.lit(key_value))


def merged_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = work_dir(spark, "customer-attributes")
    name = unique_name("churn.attributes")
    publish_table(spark, attribute_table(subscribers(spark, sf_dir)), name, f"{base}/v0")
    changes = spark.read.parquet(f"{sf_dir.rstrip('/')}/account_updates.parquet")
    return upsert(spark, name, changes, f"{base}/v1")


def churn_feature_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer attribute table after merging every attribute change."""
    return merged_attributes(spark, sf_dir)


def churn_feature_key_lookup(spark: SparkSession, sf_dir: str, key_value: str = CANARY_KEY) -> DataFrame:
    """One customer's row of the merged attribute table (none if absent)."""
    return lookup(merged_attributes(spark, sf_dir), key_value)


_ATTRS_SQL = ", ".join(f'"{a}"' for a in ATTRIBUTES)
# The table before any change, and the changes, repeats counted once.
OLD_AND_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM subscribers),
old AS (SELECT "{KEY}", {_ATTRS_SQL} FROM d WHERE "{KEY}" IN
        (SELECT "{KEY}" FROM d WHERE "{KEY}" IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
ch AS (SELECT DISTINCT * FROM account_updates)"""
_MERGE_SQL = OLD_AND_CHANGES_SQL + f""",
latest AS (SELECT "{KEY}", {", ".join(
    f'arg_max("{a}", (updated_at, update_id)) FILTER (WHERE "{a}" IS NOT NULL) AS "{a}"' for a in ATTRIBUTES)}
           FROM ch GROUP BY 1),
merged AS (SELECT coalesce(o."{KEY}", c."{KEY}") AS "{KEY}", {", ".join(
    f'coalesce(c."{a}", o."{a}") AS "{a}"' for a in ATTRIBUTES)}
           FROM old o FULL OUTER JOIN latest c ON o."{KEY}" = c."{KEY}")
"""
CHURN_FEATURE_UPSERT_SQL = _MERGE_SQL + "SELECT * FROM merged"
CHURN_FEATURE_KEY_LOOKUP_SQL = _MERGE_SQL + f"SELECT * FROM merged WHERE \"{KEY}\" = '{CANARY_KEY}'"
