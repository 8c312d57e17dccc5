"""Strict jobs fail on bad lines whatever columns they read, on small made-up landing tables."""

import tempfile

import pytest
from linecraft.operators.sketches import distinct_tokens
from linecraft.plans import scores


def test_empty_token_is_counted(spark):
    tokens = spark.createDataFrame([("t", ""), ("t", "")], "term string, word string")
    assert {r[1] for r in distinct_tokens(tokens, ["term"]).collect()} == {1.0}
