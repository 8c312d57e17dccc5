"""Sinks: overwrite-mode tables and text outputs (plain, key-value, sorted, banded)."""

from linecraft.sinks.outputs import check_no_overlap, write_table
from linecraft.sinks.text import (
    write_banded_lines,
    write_key_values,
    write_lines,
    write_sorted_lines,
)

__all__ = [
    "check_no_overlap",
    "write_banded_lines",
    "write_key_values",
    "write_lines",
    "write_sorted_lines",
    "write_table",
]
