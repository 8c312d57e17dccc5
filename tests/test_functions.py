"""Expression-level semantics: splitting, number parsing, blank test, bands."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linecraft.functions import compact_fields, is_blank, leading_key, parse_long, positional_fields
from linecraft.operators import checked_sum


def _eval(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Made-up lines covering the splitting edge cases.
SPLITS = [
    ("a,,b", ["a", "", "b"], ["a", "b"]),
    (",a", ["", "a"], ["a"]),
    ("a,b,,", ["a", "b"], ["a", "b"]),
    (",", [], []),
    (",,,", [], []),
    ("", [""], []),
    (" , ", [" ", " "], [" ", " "]),
    ("x", ["x"], ["x"]),
    (None, None, None),
]


def test_positional_split(spark):
    got = _eval(spark, [s for s, _, _ in SPLITS], positional_fields)
    assert got == [p for _, p, _ in SPLITS]


def test_compact_split(spark):
    got = _eval(spark, [s for s, _, _ in SPLITS], compact_fields)
    assert got == [c for _, _, c in SPLITS]


def test_space_split_keeps_tabs_and_inner_empties(spark):
    got = _eval(spark, ["b a b", "B  a", " a", "", "   ", "a\tb c, "], lambda c: positional_fields(c, " "))
    assert got == [["b", "a", "b"], ["B", "", "a"], ["", "a"], [""], [], ["a\tb", "c,"]]


def test_leading_key(spark):
    got = _eval(spark, ["1,Ann", "01,x", " 1,y", "", ",NoKey", "abc"], leading_key)
    assert got == ["1", "01", " 1", "", "", "abc"]


def test_parse_long(spark):
    values = ["5", "+7", "-33", "0064", " 7", "7.5", "x", "", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "１２", "7\n"]
    got = _eval(spark, values, parse_long)
    assert got == [5, 7, -33, 64, None, None, None, None, 9223372036854775807,
                   None, -9223372036854775808, None, None]


@pytest.mark.parametrize(
    "text,blank",
    [("", True), (" ", True), ("  ", True), ("\t", True), ("\u3000", True), (" \u3000\t", True),
     ("\u00a0", False), ("\u2007", False), ("\u202f", False), ("a", False), (" a ", False),
     ("\u001c", True), ("\u2003", True), ("\r\n", True), ("\u000b\f", True),
     ("\u2028", True), ("\u2029 ", True), ("\u0085", False)],
)
def test_blank(spark, text, blank):
    assert _eval(spark, [text], is_blank) == [blank]


def test_checked_sum_fails_on_overflow_in_both_modes(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([("a", big), ("a", 1), ("b", 5), ("b", None), ("c", None)], "k string, v bigint")
    ok = df.where("k <> 'a'").groupBy("k").agg(checked_sum("v").alias("t"))
    assert {r.k: r.t for r in ok.collect()} == {"b": 5, "c": None}
    previous = spark.conf.get("spark.sql.ansi.enabled")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(PySparkException):
                df.groupBy("k").agg(checked_sum("v")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", previous)
