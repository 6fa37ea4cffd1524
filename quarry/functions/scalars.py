"""Column expressions shared by the operators. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2^32: the first 8 hex digits of an MD5 read as an integer, divided by this, give [0, 1).
_HASH_SCALE = 4294967296.0


def unit_hash(key: Column | str, seed: int) -> Column:
    """u(key, seed): the first 8 hex digits of md5('<seed>:<key>') divided by 2^32.

    A reproducible uniform draw in [0, 1) that depends only on the key and the seed,
    never on partitioning, so splits and shuffles are stable across runs and clusters.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_HASH_SCALE)


def positive_probability(probability: Column | str) -> Column:
    """The class-1 probability: element 1 (0-based) of the probability array, as a
    double; NULL when the array is NULL or shorter than two."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return F.try_element_at(probability, F.lit(2)).cast("double")


def is_missing(col: Column | str, dtype: T.DataType) -> Column:
    """NULL anywhere, and NaN only in floating columns."""
    col = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(col: Column | str) -> Column:
    """A floating value with NaN turned into NULL, so aggregates skip both."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(col), col)


def binarize(col: Column | str, threshold: float) -> Column:
    """1 when value >= threshold, else 0; NULL stays NULL (NaN counts as NULL)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNull() | F.isnan(col.cast("double")), F.lit(None).cast("int")) \
        .when(col >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def plain_decimal(text: Column | str) -> Column:
    """The number in a text cell after trimming, if it is a plain decimal (optional
    sign, digits, optional fraction); NULL for blanks and anything else. Never fails."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    ok = trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, trimmed.try_cast("double"))


def decimal_text(number: Column | str) -> Column:
    """A floating number as text without an exponent, such as 12345678.5. Numbers from
    10^20 on keep the exponent, and digits beyond the 18th decimal place are rounded."""
    text = (F.col(number) if isinstance(number, str) else number).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def normalize_stage(stage: Column | str) -> Column:
    """Registry stage text with the first letter upper-cased and the rest lower-cased."""
    stage = F.col(stage) if isinstance(stage, str) else stage
    return F.concat(F.upper(F.substring(stage, 1, 1)), F.lower(F.substring(stage, 2, 1 << 30)))


def safe_model_name(name: Column | str) -> Column:
    """A model name with every '/', '.' and ':' replaced by '_'."""
    name = F.col(name) if isinstance(name, str) else name
    return F.translate(name, "/.:", "___")


def model_uri(name: Column | str, version: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    version = F.col(version) if isinstance(version, str) else version
    return F.concat(F.lit("models:/"), name, F.lit("/"), version.cast("string"))


def run_uri(run_id: Column | str) -> Column:
    """'runs:/<run_id>/model', NULL when the run id is NULL."""
    run_id = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.concat(F.lit("runs:/"), run_id, F.lit("/model"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
