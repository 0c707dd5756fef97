"""Property tests of the text parsers against the rules written in plain
Python: road numbers in text and H:MM times."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spruce.functions.dates import time_parts
from spruce.functions.text import number_text_to_int

ZERO_TEXT = "no number "


def expected_number(text):
    if text is None:
        return None
    if text == ZERO_TEXT:
        return 0
    if not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", text):
        return None
    value = int(float(text))
    return value if -(2**31) <= value < 2**31 else None


def expected_time(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}:[0-9]{2}", text):
        return None, None
    hour, minute = text.split(":")
    return int(hour), int(minute)


numbers = st.one_of(
    st.none(),
    st.just(ZERO_TEXT),
    st.integers(-99999, 99999).map(str),
    st.integers(2**31 - 2, 2**40).map(str),
    st.floats(-9999, 9999, allow_nan=False).map(lambda f: f"{f:.1f}"),
    st.text(alphabet="0123456789.-+ x", max_size=6),
)
times = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 29), st.integers(0, 99)).map(lambda t: f"{t[0]}:{t[1]:02d}"),
    st.text(alphabet="0123456789: ", max_size=6),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=20), st.lists(times, min_size=1, max_size=20))
def test_parsers_follow_their_rules(spark, texts, clocks):
    rows = [(i, t, c) for i, (t, c) in enumerate(zip(texts + [None] * len(clocks), clocks + [None] * len(texts)))]
    df = spark.createDataFrame(rows, "i int, t string, c string")
    hour, minute = time_parts("c")
    got = {r["i"]: r for r in df.select("i", number_text_to_int("t", [ZERO_TEXT]).alias("n"), hour.alias("h"), minute.alias("m")).collect()}
    for i, t, c in rows:
        assert got[i]["n"] == expected_number(t), (t, got[i]["n"])
        assert (got[i]["h"], got[i]["m"]) == expected_time(c), (c, got[i]["h"], got[i]["m"])
