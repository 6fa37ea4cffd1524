"""Registry webhook payloads: parsing delivered bodies into model events.

A body is parsed once into Spark's semi-structured VARIANT value with
``try_parse_json``; field types are checked on the variant itself, so a version
sent as a JSON number, an empty event name or a truncated body is flagged as
malformed rather than silently coerced. Everything stays inside generated code:
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# The stage whose transitions (and stage-less events) are selected for routing.
ROUTED_STAGE = "Staging"


def deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "webhook_deliveries")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def parse_events(df: DataFrame, body: str = "body", stage: str = ROUTED_STAGE) -> DataFrame:
    """Add ``malformed, event, model_name, version, to_stage, selected`` to ``df``.

    Well formed: a JSON object whose ``event`` and ``model_name`` are non-empty
    strings and whose ``version`` is a string of digits. Malformed rows carry NULL
    in every parsed field and are never selected. ``to_stage`` is NULL when absent.
    """
    v = F.try_parse_json(F.col(body))
    event, name, version, to_stage = (_field(v, k) for k in ("event", "model_name", "version", "to_stage"))
    event_s, name_s, version_s = (F.variant_get(x, "$", "string") for x in (event, name, version))
    well_formed = (
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        & _is_string(event) & (F.length(event_s) > 0)
        & _is_string(name) & (F.length(name_s) > 0)
        & _is_string(version) & version_s.rlike(r"^[0-9]+\z")
    )
    ok = F.coalesce(well_formed, F.lit(False))
    stage_s = F.try_variant_get(to_stage, "$", "string")
    parsed = df.select(
        "*",
        (~ok).alias("malformed"),
        F.when(ok, event_s).alias("event"),
        F.when(ok, name_s).alias("model_name"),
        F.when(ok, version_s.try_cast("int")).alias("version"),
        F.when(ok, stage_s).alias("to_stage"),
    )
    return parsed.withColumn(
        "selected", F.col("malformed").eqNullSafe(False) & (F.col("to_stage").isNull() | (F.col("to_stage") == stage)))


def parse_model_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivery with its parsed model event, a malformed flag and whether it
    is routed (no target stage, or bound for Staging)."""
    parsed = parse_events(deliveries(spark, sf_dir))
    return parsed.select("delivery_id", "malformed", "event", "model_name", "version", "to_stage", "selected")


PARSE_MODEL_EVENTS_SQL = r"""
WITH j AS (
  SELECT delivery_id, CASE WHEN json_valid(body) THEN body END AS body FROM webhook_deliveries
), p AS (
  SELECT delivery_id, body,
         coalesce(json_type(body) = 'OBJECT'
                  AND json_type(body, '$.event') = 'VARCHAR' AND length(body ->> '$.event') > 0
                  AND json_type(body, '$.model_name') = 'VARCHAR' AND length(body ->> '$.model_name') > 0
                  AND json_type(body, '$.version') = 'VARCHAR'
                  AND regexp_full_match(body ->> '$.version', '[0-9]+'), false) AS ok
  FROM j
), f AS (
  SELECT delivery_id, NOT ok AS malformed,
         CASE WHEN ok THEN body ->> '$.event' END AS event,
         CASE WHEN ok THEN body ->> '$.model_name' END AS model_name,
         CASE WHEN ok THEN TRY_CAST(body ->> '$.version' AS INTEGER) END AS version,
         CASE WHEN ok THEN body ->> '$.to_stage' END AS to_stage
  FROM p
)
SELECT *, (NOT malformed) AND (to_stage IS NULL OR to_stage = 'Staging') AS selected FROM f"""
