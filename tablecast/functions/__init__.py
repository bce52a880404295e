"""Column expressions (JVM-side, inside whole-stage codegen) and SQL functions."""

from tablecast.functions.columns import (
    binarize_prediction,
    equals_text,
    extract_title,
    has_family,
    is_adult_of_sex,
    is_child,
    log_target,
    map_codes,
    parse_int_or_zero,
    prediction_to_label,
    restore_target,
    strict_int_or_null,
    truncate_or_zero,
)
from tablecast.functions.sql import register_functions, run_sql

__all__ = [
    "binarize_prediction",
    "equals_text",
    "extract_title",
    "has_family",
    "is_adult_of_sex",
    "is_child",
    "log_target",
    "map_codes",
    "parse_int_or_zero",
    "prediction_to_label",
    "register_functions",
    "restore_target",
    "run_sql",
    "strict_int_or_null",
    "truncate_or_zero",
]
