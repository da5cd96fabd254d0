"""Property checks of the scalar rules against plain-Python versions, on generated text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadforge.functions.replies import extract_json, strip_fences
from leadforge.functions.text import strip_ws
from leadforge.functions.values import coerce_confidence, is_pending

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_confidence(text):
    if text is None:
        return 0
    s = text.strip()
    if not _DECIMAL.fullmatch(s):
        return 0
    v = float(s)
    if not math.isfinite(v) or abs(v) >= 2**63:
        return 0
    return int(v)


numbers = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{0,3}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,2})?\s{0,2}", fullmatch=True),
    st.text(max_size=6),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), numbers), min_size=1, max_size=40))
def test_confidence_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", coerce_confidence(F.col("v")).alias("c")).collect()}
    assert got == {i: py_confidence(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t 　UnknowaNn", max_size=10)), min_size=1, max_size=40))
def test_pending_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", is_pending(F.col("v")).alias("p"), strip_ws(F.col("v")).alias("s")).collect()
    for r in rows:
        v = values[r.i]
        assert r.p == (v is None or v.strip() in ("", "Unknown", "nan", "NaN"))
        assert r.s == (None if v is None else v.strip())


# Replies, what is left of them without fences, and the JSON span in that. All are made up for the test.
REPLIES = [
    ('{"a": 1}', '{"a": 1}', '{"a": 1}'),
    (' \n {"a": 1}\u3000', '{"a": 1}', '{"a": 1}'),
    ('```json\n{"a": 1}\n```', 'json\n{"a": 1}', '{"a": 1}'),
    ('```\n{"a": 1}\n``` and ```{"b": 2}```', '{"a": 1}', '{"a": 1}'),
    ('```{"never": "closed"}', '{"never": "closed"}', '{"never": "closed"}'),
    ('Sure: ```{"a": 1}```', 'Sure: ```{"a": 1}```', '{"a": 1}'),
    ('{"a": 1}\nor\n{"b": 2}', '{"a": 1}\nor\n{"b": 2}', '{"a": 1}\nor\n{"b": 2}'),
    ("} no object {", "} no object {", None),
    ("``````", "", None),
    ("```", "", None),
    ("", "", None),
]


def test_fences_and_spans(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(REPLIES)], "i int, v string")
    out = df.select("i", strip_fences(F.col("v")).alias("s")).select("i", "s", extract_json(F.col("s")).alias("j"))
    assert {r.i: (r.s, r.j) for r in out.collect()} == {i: r[1:] for i, r in enumerate(REPLIES)}
