"""Sources: landing tables (Parquet) and delivered text files."""

from linecraft.sources.landing import (
    ESSAYS,
    LANDING_COLUMNS,
    RECORDS,
    ROSTER,
    SCORES,
    file_order,
    folder_after,
    read_table,
    table_path,
)
from linecraft.sources.text import (
    LEFT_TAG,
    RIGHT_TAG,
    lookup_entries,
    read_lines,
    read_lookup,
    read_key_values,
    read_numbered_lines,
    read_tagged,
    tag_by_path,
    tagged_union,
)

__all__ = [
    "ESSAYS",
    "LANDING_COLUMNS",
    "LEFT_TAG",
    "RECORDS",
    "RIGHT_TAG",
    "ROSTER",
    "SCORES",
    "file_order",
    "folder_after",
    "lookup_entries",
    "read_lines",
    "read_lookup",
    "read_key_values",
    "read_numbered_lines",
    "read_table",
    "read_tagged",
    "table_path",
    "tag_by_path",
]
