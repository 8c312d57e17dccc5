"""Column expressions that split delimited text lines into fields.

Delivered lines carry no header, quoting or escaping, so a line is split on a
single separator character. Two splitting rules are used by the jobs:

* **positional** – leading and inner empty fields are kept, trailing empty
  fields are dropped, an empty line gives one empty field (``['']``) and a
  non-empty line made only of separators gives no field at all (``[]``);
* **compact** – every empty field is dropped, so later fields shift left.

Neither is a plain ``split``: Spark's ``split(s, ',', -1)`` keeps trailing
empty fields. Everything here is a built-in Catalyst expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def _check_separator(sep: str) -> None:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")


# Characters with a meaning in Java regular expressions.
REGEX_METACHARACTERS = ".$|()[]{}^?*+\\"


def separator_pattern(sep: str) -> str:
    """Java regular expression that matches ``sep`` literally.

    A plain character, or a metacharacter escaped with one backslash, keeps
    Java's single-character split fast path, which avoids compiling a regular
    expression for every row.
    """
    _check_separator(sep)
    return "\\" + sep if sep in REGEX_METACHARACTERS else sep


def positional_fields(line: Column | str, sep: str = ",") -> Column:
    """Split keeping leading and inner empty fields, dropping trailing ones.

    ``'a,,b'`` gives ``['a', '', 'b']``, ``',a'`` gives ``['', 'a']``,
    ``'a,b,,'`` gives ``['a', 'b']``, ``''`` gives ``['']`` and ``',,'``
    gives ``[]``. A NULL line gives NULL.
    """
    line = as_column(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator_pattern(sep), -1))
    )


def compact_fields(line: Column | str, sep: str = ",") -> Column:
    """Split and drop every empty field: ``'1,,math,,71'`` gives ``['1', 'math', '71']``."""
    return F.array_remove(F.split(as_column(line), separator_pattern(sep), -1), "")


def only_separators(line: Column | str, sep: str = ",") -> Column:
    """True for a non-empty line made only of separators, such as ``',,'``."""
    line = as_column(line)
    return (line != "") & (F.rtrim(line, F.lit(sep)) == "")


def leading_key(line: Column | str, sep: str = ",") -> Column:
    """Text before the first separator, the whole line if there is none.

    An empty line has the key ``''``. Nothing is trimmed, so ``'01'`` and
    ``' 1'`` stay different keys from ``'1'``.
    """
    _check_separator(sep)
    return F.substring_index(as_column(line), sep, 1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a field array, NULL when it is absent."""
    return F.get(as_column(fields), index)
