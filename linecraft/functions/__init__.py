"""Column-level building blocks: splitting, number parsing, blank tests, bands."""
from linecraft.functions.fields import (
    as_column,
    compact_fields,
    field,
    leading_key,
    only_separators,
    positional_fields,
)
from linecraft.functions.values import BLANK, DECIMAL_INTEGER, fail_when, is_blank, parse_long

__all__ = [
    "BLANK",
    "DECIMAL_INTEGER",
    "as_column",
    "compact_fields",
    "fail_when",
    "field",
    "is_blank",
    "leading_key",
    "only_separators",
    "parse_long",
    "positional_fields",
]
