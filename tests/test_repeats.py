"""Repeated-row detection against brute-force grouping, on generated rows.

Grouping treats NULL as equal to NULL, every NaN as one value and -0.0 as
0.0; the hash prefilter must find exactly the groups plain grouping finds.
"""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triplake.operators.audits import repeated_values

SCHEMA = "k int, a double, b string, c bigint"
DOUBLES = st.sampled_from([None, 0.0, -0.0, 1.5, -1.5, float("nan"), 1e300])
STRINGS = st.sampled_from([None, "", "x", "X", " x"])
ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), DOUBLES, STRINGS, st.sampled_from([None, 0, 7])),
    min_size=0, max_size=40,
)


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return 0.0 if v == 0 else v
    return v


def _by_hand(rows):
    counts = Counter((r[0], *[_canon(v) for v in r[1:]]) for r in rows)
    per_key = Counter()
    for (k, *_), n in counts.items():
        if n > 1:
            per_key[(k, n)] += 1
    return per_key


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, copies=st.integers(min_value=0, max_value=3))
def test_repeats_match_plain_grouping(spark, rows, copies):
    rows = rows + rows[:copies]  # some exact copies on top of chance repeats
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r["k"], r["n"]) for r in repeated_values(df, ["a", "b", "c"], keys=["k"]).collect())
    assert got == _by_hand(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_many_repeats_are_grouped_at_once(spark, rows):
    df = spark.createDataFrame(rows + rows, SCHEMA)
    got = Counter((r["k"], r["n"]) for r in repeated_values(df, ["a", "b", "c"], keys=["k"], max_hashes=0).collect())
    assert got == _by_hand(rows + rows)
