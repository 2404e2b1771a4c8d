"""Randomised checks of column expressions and operators against plain Python.

Each example puts many random rows into one DataFrame, so one Spark job
checks them all.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demographix.functions.columns import calendar_date, date_form, token_count
from demographix.operators.rows import smallest_row_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pieces = st.lists(st.sampled_from(["a1", "a2", "", "a10", "b 2", "应用"]), min_size=1, max_size=6)
lists = st.one_of(st.none(), pieces.map("#".join))


@SETTINGS
@given(st.lists(lists, min_size=1, max_size=40))
def test_token_count_matches_python_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["n"] for r in df.select("i", token_count("v").alias("n")).collect()}
    assert got == {i: (0 if v is None else len(v.split("#"))) for i, v in enumerate(values)}


def _python_day(text):
    if text is None or len(text) != 10:
        return None
    for sep in "-/":
        parts = text.split(sep)
        if len(parts) == 3 and [len(p) for p in parts] == [4, 2, 2] and all(p.isascii() and p.isdigit() for p in parts):
            try:
                return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
            except ValueError:
                return None
    return None


dates = st.one_of(
    st.none(), st.just(""),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.strftime("%Y/%m/%d")),
    st.tuples(st.integers(1000, 9999), st.integers(0, 19), st.integers(0, 39), st.sampled_from("-/.")).map(
        lambda t: f"{t[0]:04d}{t[3]}{t[1]:02d}{t[3]}{t[2]:02d}"),
    st.text(alphabet="0123456789-/ ", max_size=11),
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_calendar_date_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", calendar_date("v").alias("d"), date_form("v").alias("f")).collect()
    for r in rows:
        text = values[r["i"]]
        want = _python_day(text)
        assert r["d"] == want, text
        if text is None or text == "":
            assert r["f"] == "missing"
        elif want is None:
            assert r["f"] == "other"
        else:
            assert r["f"] == ("iso" if "-" in text else "slash")


cells = st.one_of(st.none(), st.integers(-3, 3))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), cells, st.one_of(st.none(), st.sampled_from(["a", "b", "", "a "]))),
                min_size=1, max_size=40))
def test_smallest_row_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "uid long, x int, s string")
    got = {r["uid"]: (r["x"], r["s"]) for r in smallest_row_per_key(df).collect()}

    def key(row):
        return tuple((v is None, v if v is not None else 0 if i == 0 else "") for i, v in enumerate(row[1:]))

    want = {}
    for uid in {r[0] for r in rows}:
        best = min((r for r in rows if r[0] == uid), key=key)
        want[uid] = best[1:]
    assert got == want
    assert df.select(F.count_distinct("uid")).first()[0] == len(got)
