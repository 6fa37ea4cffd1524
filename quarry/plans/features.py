"""Feature preparation jobs: auditing and encoding the raw customer export (bronze
to silver), imputing, scaling and one-hot encoding the shell measurements, and the
small column fixes (casting text totals, constant fills, conditional updates).

Every fit is a Spark aggregation whose result has one row per column or per
distinct value; only per-column scalars (medians, means, short vocabularies behind
a size check) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import decimal_text, plain_decimal, present
from quarry.operators import encoding as enc
from quarry.session import unique_name, work_dir
from quarry.sources.tables import publish_table, read_table

MEASURES = ["length", "diameter", "height", "whole_weight", "shucked_weight", "viscera_weight", "shell_weight"]
SUFFIX = "_encode"
MISSING = "missing"


def subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subscribers")


def shells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shell_measures")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


# --- bronze audit -------------------------------------------------------------

def audit(df: DataFrame) -> DataFrame:
    """One row per column in table order: type, row count, missing (NULL, and NaN in
    floating columns), present, mean and sample deviation of numeric columns, and
    the smallest and largest present values as text, numbers in plain decimal form.
    All columns are aggregated side by side in one pass without a shuffle of rows."""
    aggs, rows = [F.count(F.lit(1)).alias("row_count")], []
    for i, f in enumerate(df.schema.fields, start=1):
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        value = present(F.col(f.name)) if floating else F.col(f.name)
        number = value.cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        aggs += [F.count(value).alias(f"present_{i}"), F.avg(number).alias(f"mean_{i}"),
                 F.stddev_samp(number).alias(f"stddev_{i}"), F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}")]
        text = decimal_text if floating else lambda c: F.col(c).cast("string")
        rows.append(F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count"), (F.col("row_count") - F.col(f"present_{i}")).alias("missing"), F.col(f"present_{i}").alias("present"),
            F.col(f"mean_{i}").alias("mean"), F.col(f"stddev_{i}").alias("stddev"),
            text(f"min_{i}").alias("min_value"), text(f"max_{i}").alias("max_value")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def churn_bronze_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and per-column type, missing, present, mean, deviation, min, max."""
    return audit(subscribers(spark, sf_dir))


# Column order and types of the customer export, for the SQL statements below.
SUBSCRIBER_COLUMNS = [
    ("customerID", "string"), ("gender", "string"), ("SeniorCitizen", "int"), ("Partner", "string"),
    ("Dependents", "string"), ("tenure", "int"), ("PhoneService", "string"), ("MultipleLines", "string"),
    ("InternetService", "string"), ("OnlineSecurity", "string"), ("OnlineBackup", "string"),
    ("DeviceProtection", "string"), ("TechSupport", "string"), ("StreamingTV", "string"),
    ("StreamingMovies", "string"), ("Contract", "string"), ("PaperlessBilling", "string"),
    ("PaymentMethod", "string"), ("MonthlyCharges", "double"), ("TotalCharges", "string"), ("Churn", "string"),
]
SUBSCRIBER_TEXT = [c for c, t in SUBSCRIBER_COLUMNS if t == "string"]
SUBSCRIBER_NUMERIC = [c for c, t in SUBSCRIBER_COLUMNS if t != "string"]


def _bronze_audit_sql() -> str:
    parts = []
    for i, (c, t) in enumerate(SUBSCRIBER_COLUMNS, start=1):
        if t == "string":
            miss = f'"{c}" IS NULL'
            parts.append(
                f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {miss}) AS missing, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
                f'min("{c}") AS min_value, max("{c}") AS max_value FROM subscribers')
        else:
            v = f'CASE WHEN NOT isnan("{c}") THEN "{c}" END' if t == "double" else f'"{c}"'
            miss = f'"{c}" IS NULL OR isnan("{c}")' if t == "double" else f'"{c}" IS NULL'
            parts.append(
                f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {miss}) AS missing, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
                f"CAST(min({v}) AS VARCHAR) AS min_value, CAST(max({v}) AS VARCHAR) AS max_value FROM subscribers")
    return ("SELECT CAST(position AS INT) AS position, column_name, data_type, row_count, missing, "
            "row_count - missing AS present, mean, stddev, min_value, max_value FROM ("
            + "\nUNION ALL\n".join(parts) + ")")


CHURN_BRONZE_AUDIT_SQL = _bronze_audit_sql()


# --- silver: frequency-ranked codes ---------------------------------------------

def encode_frequency(df: DataFrame) -> DataFrame:
    """Numeric columns unchanged, then ``<col>_encode`` for every text column in
    input order: codes ranked by frequency, fitted on ``df`` itself."""
    text = text_columns(df)
    numeric = [c for c in df.columns if c not in text]
    codes = enc.frequency_codes(df, text)
    coded = enc.apply_codes(df, codes, text, SUFFIX)
    return coded.select(*numeric, *[f"{c}{SUFFIX}" for c in text])


def write_silver(spark: SparkSession, bronze: DataFrame, path: str, name: str) -> DataFrame:
    """Encode bronze, assemble the model input vector ``features`` (every column
    except the key and label codes), store the silver table at ``path`` under
    ``name`` and return the stored table."""
    silver = encode_frequency(bronze)
    inputs = [c for c in silver.columns if c not in ("customerID_encode", "Churn_encode")]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(silver)
    publish_table(spark, assembled, name, path)
    return spark.table(name)


def silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver table of this run's bronze rows, stored below the shared folder."""
    stored = write_silver(spark, subscribers(spark, sf_dir), work_dir(spark, "silver"),
                          unique_name("churn.silver"))
    return stored.drop("features")


def churn_encode_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency-ranked double codes for every text column; numeric columns kept."""
    return silver(spark, sf_dir)


def _long_text_sql(cols: list[str], table: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS c, \"{c}\" AS v FROM {table}" for c in cols)


_CODES_SQL = f"""
WITH long AS ({_long_text_sql(SUBSCRIBER_TEXT, "subscribers")}),
codes AS (
  SELECT c, v, CAST(row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) - 1 AS DOUBLE) AS code
  FROM long WHERE v IS NOT NULL GROUP BY c, v
),
sizes AS (SELECT c, CAST(count(*) AS DOUBLE) AS n FROM codes GROUP BY c)
"""


def _code_expr(c: str, table_alias: str = "s") -> str:
    return (f"coalesce((SELECT code FROM codes WHERE c = '{c}' AND v = {table_alias}.\"{c}\"), "
            f"(SELECT n FROM sizes WHERE c = '{c}'), 0.0) AS \"{c}{SUFFIX}\"")


CHURN_ENCODE_SILVER_SQL = _CODES_SQL + "SELECT " + ", ".join(
    [f's."{c}"' for c in SUBSCRIBER_NUMERIC] + [_code_expr(c) for c in SUBSCRIBER_TEXT]) + " FROM subscribers s"


def conditional_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver key and gender codes, with gender code 1.0 replaced by 0.0."""
    s = encode_frequency(subscribers(spark, sf_dir).select("customerID", "gender"))
    g = F.col("gender_encode")
    return s.select("customerID_encode", F.when(g == 1.0, F.lit(0.0)).otherwise(g).alias("gender_encode"))


CONDITIONAL_UPDATE_SQL = _CODES_SQL + f"""
, silver AS (SELECT {_code_expr("customerID")}, {_code_expr("gender")} FROM subscribers s)
SELECT customerID_encode, CASE WHEN gender_encode = 1.0 THEN 0.0 ELSE gender_encode END AS gender_encode
FROM silver"""


# --- small column fixes ---------------------------------------------------------

def total_charges_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """TotalCharges as a number; blanks and unparsable text become NULL."""
    return subscribers(spark, sf_dir).select(
        "customerID", "TotalCharges", plain_decimal("TotalCharges").alias("total_charges"))


TOTAL_CHARGES_CAST_SQL = r"""
SELECT customerID, TotalCharges,
       CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_charges
FROM subscribers"""

IMPUTE_CONSTANT_COLUMNS = ["gender", "Contract", "Churn"]


def impute_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """gender, Contract and Churn with NULL replaced by 'missing'."""
    return subscribers(spark, sf_dir).select(
        "customerID", *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in IMPUTE_CONSTANT_COLUMNS])


IMPUTE_CONSTANT_SQL = "SELECT customerID, " + ", ".join(
    f"coalesce({c}, 'missing') AS {c}" for c in IMPUTE_CONSTANT_COLUMNS) + " FROM subscribers"


# --- one-hot and label codes -------------------------------------------------------

def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contract and payment-method indicator vectors of each attribute change, over
    vocabularies fitted on the customer export."""
    subs = subscribers(spark, sf_dir)
    contract = enc.sorted_vocabulary(subs, "Contract")
    payment = enc.sorted_vocabulary(subs, "PaymentMethod")
    updates = read_table(spark, sf_dir, "account_updates")
    return updates.select("update_id", enc.one_hot("Contract", contract).alias("contract_vec"),
                          enc.one_hot("PaymentMethod", payment).alias("payment_vec"))


ONE_HOT_ENCODE_SQL = """
WITH cv AS (SELECT list(v ORDER BY v) AS vocab FROM (SELECT DISTINCT Contract AS v FROM subscribers WHERE Contract IS NOT NULL)),
pv AS (SELECT list(v ORDER BY v) AS vocab FROM (SELECT DISTINCT PaymentMethod AS v FROM subscribers WHERE PaymentMethod IS NOT NULL))
SELECT a.update_id,
       list_transform(cv.vocab, lambda x: CAST(coalesce(x = a.Contract, false) AS INT)) AS contract_vec,
       list_transform(pv.vocab, lambda x: CAST(coalesce(x = a.PaymentMethod, false) AS INT)) AS payment_vec
FROM account_updates a, cv, pv"""


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct sex value with a gap-free code in sorted order and its row count."""
    return enc.sorted_codes(shells(spark, sf_dir), "sex")


LABEL_ENCODE_SQL = """
SELECT sex, CAST(row_number() OVER (ORDER BY sex) - 1 AS INT) AS code, count(*) AS rows
FROM shell_measures WHERE sex IS NOT NULL GROUP BY sex"""


# --- shell measures: impute, scale, one-hot -------------------------------------------

def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing measures replaced by the column's exact interpolated median."""
    df = shells(spark, sf_dir)
    med = enc.column_medians(df, MEASURES)
    return df.select("specimen_id", *[enc.fill_missing(c, med[c]) for c in MEASURES])


def _present_sql(c: str, alias: str = "") -> str:
    ref = f"{alias}.{c}" if alias else c
    return f"CASE WHEN NOT isnan({ref}) THEN {ref} END"


_MEDIANS_SQL = "med AS (SELECT " + ", ".join(
    f"median({_present_sql(c)}) AS {c}" for c in MEASURES) + " FROM shell_measures)"
_IMPUTED_SQL = "imputed AS (SELECT s.specimen_id, s.sex, " + ", ".join(
    f"coalesce({_present_sql(c, 's')}, med.{c}) AS {c}" for c in MEASURES) + " FROM shell_measures s, med)"

IMPUTE_MEDIAN_SQL = f"WITH {_MEDIANS_SQL}, {_IMPUTED_SQL} SELECT specimen_id, {', '.join(MEASURES)} FROM imputed"


def impute_median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing measures replaced by an approximate median from quantile sketches."""
    df = shells(spark, sf_dir)
    med = enc.approx_column_medians(df, MEASURES)
    return df.select("specimen_id", *[enc.fill_missing(c, med[c]) for c in MEASURES])


def column_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median-impute and standardize the measures, constant-impute and one-hot
    encode sex, and put both blocks into one feature array."""
    df = shells(spark, sf_dir)
    med = enc.column_medians(df, MEASURES)
    imputed = df.select("specimen_id", F.coalesce(F.col("sex"), F.lit(MISSING)).alias("sex"),
                        *[enc.fill_missing(c, med[c]) for c in MEASURES])
    scaled = enc.standardize(imputed, MEASURES)
    vocab = enc.sorted_vocabulary(imputed, "sex")
    indicators = [F.when(F.col("sex") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocab]
    return imputed.select("specimen_id", F.array(*scaled, *indicators).alias("features"))


COLUMN_TRANSFORM_SQL = f"""
WITH {_MEDIANS_SQL}, {_IMPUTED_SQL},
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in MEASURES)} FROM imputed),
vocab AS (SELECT list(v ORDER BY v) AS vs FROM (SELECT DISTINCT coalesce(sex, 'missing') AS v FROM shell_measures))
SELECT i.specimen_id,
       [{", ".join(f"(i.{c} - stats.m_{c}) / stats.s_{c}" for c in MEASURES)}]
       || list_transform(vocab.vs, lambda x: CASE WHEN x = coalesce(i.sex, 'missing') THEN 1.0 ELSE 0.0 END) AS features
FROM imputed i, stats, vocab"""
