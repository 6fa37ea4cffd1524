"""Column expressions: hashing, probabilities, missing values, casts and names."""

from quarry.functions.scalars import (
    binarize,
    is_missing,
    model_uri,
    normalize_stage,
    plain_decimal,
    positive_probability,
    present,
    run_uri,
    safe_model_name,
    unit_hash,
    utc_day,
)

__all__ = [
    "binarize",
    "is_missing",
    "model_uri",
    "normalize_stage",
    "plain_decimal",
    "positive_probability",
    "present",
    "run_uri",
    "safe_model_name",
    "unit_hash",
    "utc_day",
]
