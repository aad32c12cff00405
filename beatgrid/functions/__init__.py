"""Column expressions used across the library (all JVM-side, no UDFs)."""

from beatgrid.functions.expressions import (
    age_in_days,
    default_if_null,
    field,
    int_or_zero,
    round_metric,
    duration_label,
    genre_tokens,
    int_text,
    is_json_object,
    json_elements,
    json_text,
    join_tokens,
    parse_release_date,
    released_on_or_after,
    round_half_up,
    text,
    thousands_label,
    trim_spaces,
)

__all__ = [
    "age_in_days",
    "default_if_null",
    "field",
    "int_or_zero",
    "round_metric",
    "duration_label",
    "genre_tokens",
    "int_text",
    "is_json_object",
    "json_elements",
    "json_text",
    "join_tokens",
    "parse_release_date",
    "released_on_or_after",
    "round_half_up",
    "text",
    "thousands_label",
    "trim_spaces",
]
