"""Strict parsing of text lookups against plain Python versions, on generated strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campaignkit.functions import columns as C

_PIECES = st.sampled_from(["0", "1", "7", "12", "2026", "-", "+", ".", "E", "e", " ", "\t", "/", "x", "10", "31"])
_TEXT = st.lists(_PIECES, max_size=8).map("".join)


def _py_int(s):
    t = s.strip(" \t\n\r\x0b\x0c")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


def _py_date(s):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_TEXT, min_size=20, max_size=60))
def test_strict_integer_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(C.strict_integer("s").alias("v")).collect()]
    assert got == [_py_int(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)).map(
    lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}") | _TEXT, min_size=20, max_size=60))
def test_iso_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(C.iso_date("s").alias("v")).collect()]
    assert got == [_py_date(t) for t in texts]
