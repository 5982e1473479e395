"""Column expressions: text rules, CSV fields, number text and surrogate keys."""

from millrace.functions.keys import concat_id, row_mean, surrogate_key, to_double, to_varchar
from millrace.functions.text import (
    CODE_PATTERN,
    NULL_TOKENS,
    canonical_number_text,
    csv_split,
    is_valid_code,
    null_if_token,
)

__all__ = [
    "CODE_PATTERN", "NULL_TOKENS", "canonical_number_text", "concat_id", "csv_split",
    "is_valid_code", "null_if_token", "row_mean", "surrogate_key", "to_double", "to_varchar",
]
