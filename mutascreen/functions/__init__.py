"""Column expressions built from Spark's own functions."""

from mutascreen.functions.text import (
    after_first,
    before_first,
    csv_fields,
    first_csv_field,
    name_and_alias,
    nan_to_null,
    normalize_line_ends,
    parse_level,
)

__all__ = [
    "after_first", "before_first", "csv_fields", "first_csv_field", "name_and_alias",
    "nan_to_null", "normalize_line_ends", "parse_level",
]
