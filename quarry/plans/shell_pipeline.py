"""The ring-count regression pipeline over shell measurements, as stored tables:
ingest (names normalized, CSV copy), prepare (standardized measures, sex
indicators, gap-free index), publish the label-free feature table, split by
index into train / validation / test, and assemble the training set by looking
features up by index.

Each step reads what the previous step stored, so a lost executor recomputes at
most one step. Fitting the scaler is one aggregation pass; the index is a
distributed running count (no single-task window); the split uses only the row
count and the index, so it does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import present
from quarry.operators import encoding as enc
from quarry.operators.ordering import row_index
from quarry.session import unique_name, work_dir
from quarry.sources.tables import (
    CSV_TIMESTAMP_FORMAT,
    overwrite_table,
    publish_table,
    read_csv_named,
    read_table,
    write_csv,
)

# Column names as the shell measurements are delivered, in stored order.
DELIVERED_NAMES = ["Specimen id", "Sex", "Length", "Diameter", "Height", "Whole weight", "Shucked weight",
                "Viscera weight", "Shell weight", "Rings", "Station", "Collected at"]
MEASURES = ["length", "diameter", "height", "whole_weight", "shucked_weight", "viscera_weight", "shell_weight"]
SEXES = ["F", "I", "M"]
INDICATORS = [f"sex_{s}" for s in SEXES]
LABEL = "rings"
INDEX = "index"
# Shares of the index range given to train and validation; the rest is test.
TRAIN_SHARE = (7, 10)
VALID_SHARE = (15, 100)
SPLITS = ["train", "valid", "test"]
FEATURE_TABLE_DESCRIPTION = "Standardized shell measures and sex indicators per prepared row, no label"


def normalized_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


# --- ingest ----------------------------------------------------------------------

def name_columns(df: DataFrame, names: Sequence[str] = DELIVERED_NAMES) -> DataFrame:
    """Give the columns the declared names by position, then lower-case them with
    spaces as underscores, and store rings as a double."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names declared for {len(df.columns)} columns")
    named = df.toDF(*names)
    renamed = named.toDF(*[normalized_name(n) for n in names])
    return renamed.withColumn(LABEL, F.col(LABEL).cast("double"))


def ingest(df: DataFrame, csv_path: str, table_path: str) -> DataFrame:
    """Store the normalized table at ``table_path`` and a CSV copy (header row, no
    index column) at ``csv_path``, each replacing what was there; returns the
    stored table."""
    normalized = name_columns(df)
    overwrite_table(normalized, table_path)
    stored = df.sparkSession.read.parquet(table_path)
    write_csv(stored, csv_path)
    return stored


def read_csv_copy(spark: SparkSession, csv_path: str, schema: T.StructType) -> DataFrame:
    return read_csv_named(spark, csv_path, schema, header=True)


def abalone_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shell measurements with normalized names and rings as double, as stored."""
    base = work_dir(spark, "shells")
    return ingest(read_table(spark, sf_dir, "shell_measures"), f"{base}/csv", f"{base}/table")


_MALFORMED = "_malformed"
# Types of a delivered line's fields, in the order of their names.
LINE_TYPES = [T.LongType(), T.StringType(), *[T.DoubleType()] * len(MEASURES), T.IntegerType(), T.StringType(),
              T.TimestampType()]


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Store headerless CSV lines (column ``value``) as the normalized table.

    Fields are taken by position with the declared names and types; an empty field is
    NULL. Lines with too few or too many fields, or with a value that its type cannot
    hold, go to ``quarantine_path`` as raw text. Both targets are replaced; returns the
    stored table.
    """
    declared = [*zip(DELIVERED_NAMES, LINE_TYPES), (_MALFORMED, T.StringType())]
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in declared)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MALFORMED, "timestampFormat": CSV_TIMESTAMP_FORMAT}
    parsed = lines.select("value", F.from_csv("value", schema, options).alias("row"))
    bad = F.col("row").isNull() | F.col(f"row.{_MALFORMED}").isNotNull()
    overwrite_table(parsed.where(bad).select("value"), quarantine_path)
    overwrite_table(name_columns(parsed.where(~bad).select("row.*").drop(_MALFORMED)), table_path)
    return lines.sparkSession.read.parquet(table_path)


# --- prepare ----------------------------------------------------------------------

def prepare(df: DataFrame) -> DataFrame:
    """Index rows 0..n-1 by specimen_id (repeats kept, numbered consecutively),
    standardize each measure over its present values (NaN and NULL stay NULL),
    expand trimmed upper-cased sex into 0/1 indicators and keep rings unscaled."""
    present_measures = df.select("specimen_id", *[present(F.col(c).cast("double")).alias(c) for c in MEASURES],
                                 F.upper(F.trim(F.col("sex"))).alias("sex"), F.col(LABEL).cast("double").alias(LABEL))
    scaled = enc.standardize(present_measures, MEASURES)
    indicators = [F.coalesce((F.col("sex") == F.lit(s)).cast("int"), F.lit(0)).alias(f"sex_{s}") for s in SEXES]
    prepared = present_measures.select("specimen_id", *scaled, *indicators, LABEL)
    indexed = row_index(prepared, ["specimen_id"], index_col=INDEX)
    return indexed.select(INDEX, "specimen_id", *MEASURES, *INDICATORS, LABEL)


def store_prepared(spark: SparkSession, shells: DataFrame, path: str) -> DataFrame:
    overwrite_table(prepare(shells), path)
    return spark.read.parquet(path)


def prepared_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store_prepared(spark, read_table(spark, sf_dir, "shell_measures"), work_dir(spark, "shells-prepared"))


def abalone_prepare_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored regression table: index, specimen, scaled measures, indicators, rings."""
    return prepared_table(spark, sf_dir)


_PRESENT = {c: f"CASE WHEN NOT isnan({c}) THEN {c} END" for c in MEASURES}
ABALONE_PREPARE_FEATURES_SQL = f"""
WITH s AS (SELECT specimen_id, {", ".join(f"{_PRESENT[c]} AS {c}" for c in MEASURES)},
                  upper(trim(sex)) AS sex, CAST(rings AS DOUBLE) AS rings FROM shell_measures),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in MEASURES)} FROM s)
SELECT row_number() OVER (ORDER BY specimen_id) - 1 AS "index", specimen_id,
       {", ".join(f"(s.{c} - st.m_{c}) / st.s_{c} AS {c}" for c in MEASURES)},
       {", ".join(f"CAST(coalesce(sex = '{x}', false) AS INTEGER) AS sex_{x}" for x in SEXES)},
       rings
FROM s, st"""


# --- feature table -----------------------------------------------------------------

def validate_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is never NULL and never repeated (one aggregation pass)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("present"),
                 F.count_distinct(key).alias("distinct")).first()
    if row["present"] != row["n"]:
        raise ValueError(f"key {key} has NULL values")
    if row["distinct"] != row["n"]:
        raise ValueError(f"key {key} has repeated values")


def create_feature_table(spark: SparkSession, prepared: DataFrame, name: str, path: str) -> DataFrame:
    """Publish the prepared rows without the label as table ``name`` keyed by the
    index; fails if the key is invalid or the table exists."""
    features = prepared.drop(LABEL)
    validate_key(features, INDEX)
    publish_table(spark, features, name, path, properties={"primary_key": INDEX, "comment": FEATURE_TABLE_DESCRIPTION})
    return spark.table(name)


def feature_table(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    return create_feature_table(spark, prepared, unique_name("shells.features"), work_dir(spark, "shell-features"))


def abalone_feature_table_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored label-free shell feature table keyed by index."""
    return feature_table(spark, prepared_table(spark, sf_dir))


ABALONE_FEATURE_TABLE_CREATE_SQL = ABALONE_PREPARE_FEATURES_SQL.replace(",\n       rings\nFROM s, st", "\nFROM s, st")


# --- split -------------------------------------------------------------------------

def split_bounds(n: int) -> tuple[int, int]:
    """``(train_end, valid_end)``: train is index < floor(0.7 n), validation the next
    floor(0.15 n) rows, test the rest. Integer arithmetic, no float rounding."""
    train = n * TRAIN_SHARE[0] // TRAIN_SHARE[1]
    valid = n * VALID_SHARE[0] // VALID_SHARE[1]
    return train, train + valid


def assign_split(prepared: DataFrame) -> DataFrame:
    n = prepared.count()
    train_end, valid_end = split_bounds(n)
    idx = F.col(INDEX)
    part = F.when(idx < train_end, "train").when(idx < valid_end, "valid").otherwise("test")
    return prepared.withColumn("split", part)


def store_splits(prepared: DataFrame, base: str) -> dict[str, str]:
    """Write each part as its own table below ``base`` (replacing earlier ones);
    returns the path of each part."""
    labelled = assign_split(prepared)
    paths = {}
    for s in SPLITS:
        paths[s] = f"{base}/{s}"
        overwrite_table(labelled.where(F.col("split") == s).drop("split"), paths[s])
    return paths


def stored_splits(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, dict[str, str]]:
    prepared = prepared_table(spark, sf_dir)
    return prepared, store_splits(prepared, work_dir(spark, "shell-splits"))


def abalone_split_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index, specimen and part of every prepared row, read back from the stored parts."""
    _, paths = stored_splits(spark, sf_dir)
    parts = [spark.read.parquet(paths[s]).select(INDEX, "specimen_id", F.lit(s).alias("split")) for s in SPLITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ABALONE_SPLIT_STORE_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY specimen_id) - 1 AS "index", specimen_id FROM shell_measures),
n AS (SELECT count(*) AS n FROM p)
SELECT "index", specimen_id,
       CASE WHEN "index" < (n * 7) // 10 THEN 'train'
            WHEN "index" < (n * 7) // 10 + (n * 15) // 100 THEN 'valid' ELSE 'test' END AS split
FROM p, n"""


# --- training set --------------------------------------------------------------------

def training_set(spine: DataFrame, features: DataFrame, key: str = INDEX,
                 exclude: Sequence[str] = ("specimen_id",)) -> DataFrame:
    """Every spine row with each feature looked up by ``key`` (NULL when the key is
    missing from the feature table). A feature named like a spine column other
    than the key is an error."""
    cols = [c for c in features.columns if c != key and c not in exclude]
    clash = sorted(set(cols) & (set(spine.columns) - {key}))
    if clash:
        raise ValueError(f"feature columns {clash} collide with spine columns")
    return spine.join(features.select(key, *cols), key, "left").select(*spine.columns, *cols)


def abalone_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train-part spine of index and rings with features looked up by index."""
    prepared, paths = stored_splits(spark, sf_dir)
    features = feature_table(spark, prepared)
    spine = spark.read.parquet(paths["train"]).select(INDEX, LABEL)
    return training_set(spine, features)


ABALONE_TRAINING_SET_SQL = f"""
WITH p AS ({ABALONE_PREPARE_FEATURES_SQL}),
n AS (SELECT count(*) AS n FROM p)
SELECT p."index", rings, {", ".join(MEASURES)}, {", ".join(INDICATORS)}
FROM p, n WHERE p."index" < (n * 7) // 10"""
