"""Line-level operators: tokenize, key, parse, validate and format records.

Each operator is a ``DataFrame -> DataFrame`` function made of built-in
expressions, so it composes with ``df.transform`` and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions import (
    as_column,
    compact_fields,
    fail_when,
    field,
    is_blank,
    leading_key,
    only_separators,
    parse_long,
    positional_fields,
)

ON_ERROR = ("fail", "drop", "keep")


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def parse_fields(
    df: DataFrame, col: str = "line", sep: str = ",", compact: bool = False, out: str = "fields"
) -> DataFrame:
    """Add ``out``: the line split on ``sep`` with the positional or the compact rule."""
    fields = compact_fields(col, sep) if compact else positional_fields(col, sep)
    return df.withColumn(out, fields)


def tokenize(
    df: DataFrame, col: str = "line", sep: str = " ", keep: Sequence[str] = (), position: bool = False
) -> DataFrame:
    """One row per token of ``col`` split with the positional rule.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and a line of only separators none. No case
    folding, trimming or punctuation stripping happens, and a tab is token
    content. With ``position`` the 1-based ``token_no`` is added.
    """
    tokens = positional_fields(col, sep)
    if position:
        return df.select(*keep, F.posexplode(tokens).alias("token_no", "word")).withColumn(
            "token_no", (F.col("token_no") + 1).cast("int")
        )
    return df.select(*keep, F.explode(tokens).alias("word"))


def with_join_key(
    df: DataFrame, col: str = "line", sep: str = ",", on_error: str = "fail", out: str = "key"
) -> DataFrame:
    """Add ``out``: the untrimmed text before the first separator.

    A non-empty line made only of separators has no key: with
    ``on_error='fail'`` it fails the job, with ``'drop'`` it is removed and
    with ``'keep'`` its key is NULL.
    """
    _check_on_error(on_error)
    line = as_column(col)
    bad = only_separators(line, sep)
    key = leading_key(line, sep)
    if on_error == "fail":
        key = fail_when(bad, F.concat(F.lit("line has no key field: "), line), key)
    elif on_error == "drop":
        df = df.where(~bad)
    else:
        key = F.when(~bad, key)
    return df.withColumn(out, key)


def require_fields(df: DataFrame, fields: str, at_least: int, at_most: int | None = None) -> DataFrame:
    """Silently keep rows whose field count lies in ``[at_least, at_most]``."""
    size = F.size(fields)
    cond = size >= at_least if at_most is None else size.between(at_least, at_most)
    return df.where(cond)


def with_long_key(
    df: DataFrame,
    fields: str = "fields",
    index: int = 1,
    on_error: str = "fail",
    out: str = "sort_key",
    context: str = "line",
) -> DataFrame:
    """Add ``out``: field ``index`` read as a signed 64-bit decimal integer.

    A malformed or overflowing number fails the job (``'fail'``), removes the
    row (``'drop'``) or leaves NULL (``'keep'``).
    """
    _check_on_error(on_error)
    value = parse_long(field(fields, index))
    if on_error == "fail":
        message = F.concat(F.lit("not a 64-bit integer in: "), F.coalesce(F.col(context), F.lit("NULL")))
        value = fail_when(value.isNull(), message, value)
    elif on_error == "drop":
        df = df.where(value.isNotNull())
    return df.withColumn(out, value)


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Remove rows whose value is NULL, empty or only whitespace."""
    return df.where(~is_blank(col))


def format_lines(df: DataFrame, cols: Sequence[str | Column], sep: str, out: str = "line") -> DataFrame:
    """One output line per row: the columns joined by ``sep``."""
    return df.select(F.concat_ws(sep, *[as_column(c) for c in cols]).alias(out))
