"""Column expressions that read numbers and test text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.fields import as_column

# A signed decimal integer: an optional '+' or '-', then ASCII digits only.
# '\z' anchors at the very end; '$' would also match before a final line break.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"

# Blank text: empty, or only whitespace. Whitespace is tab, LF, U+000B, FF, CR,
# U+001C to U+001F and the Unicode separators of spaces, lines (U+2028) and
# paragraphs (U+2029), except the no-break spaces U+00A0, U+2007 and U+202F.
BLANK = r"^[\t\n\x0B\f\r\x1C-\x1F\p{Z}&&[^\x{00A0}\x{2007}\x{202F}]]*\z"


def parse_long(text: Column | str) -> Column:
    """Read a signed 64-bit decimal integer; NULL when malformed or overflowing.

    A plain cast would also accept surrounding spaces and decimals, so the text
    is checked against :data:`DECIMAL_INTEGER` first. ``'+64'`` and ``'0064'``
    both read as 64.
    """
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only whitespace (see :data:`BLANK`)."""
    return as_column(text).rlike(BLANK)


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, or a task error carrying ``message`` where ``condition`` holds.

    The check lives inside the value that the job outputs, so the optimizer
    cannot prune it away or move it past the filter that guards it.
    """
    if isinstance(message, str):
        message = F.lit(message)
    return F.when(condition, F.raise_error(message)).otherwise(value)
