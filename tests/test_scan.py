"""The skew-safe ordered scan equals a one-task window computed by brute force."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.scan import Running, running, smallest_at_or_above

KINDS = ["sum", "count", "max", "min", "first", "last"]


def brute(pdf: pd.DataFrame, keys: list[str], kind: str, inclusive: bool) -> dict[int, object]:
    out = {}
    groups = pdf.sort_values(["t", "id"]).groupby(keys, dropna=False) if keys else [(None, pdf.sort_values(["t", "id"]))]
    for _, g in groups:
        seen: list = []
        for row in g.itertuples():
            window = seen + [row.v] if inclusive else list(seen)
            vals = [x for x in window if x is not None and not pd.isna(x)]
            if kind == "count":
                res = len(vals)
            elif not vals:
                res = None
            elif kind == "sum":
                res = sum(vals)
            elif kind == "max":
                res = max(vals)
            elif kind == "min":
                res = min(vals)
            elif kind == "first":
                res = vals[0]
            else:
                res = vals[-1]
            out[row.id] = res
            seen.append(row.v)
    return out


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(0, 50),
        st.one_of(st.none(), st.integers(-100, 100)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, kind=st.sampled_from(KINDS), inclusive=st.booleans(), keyed=st.booleans(),
       buckets=st.integers(1, 5))
def test_running_matches_brute_force(spark, rows, kind, inclusive, keyed, buckets):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k string, t int, v bigint")
    keys = ["k"] if keyed else []
    got = running(df, ["t", "id"], [Running("r", kind, "v", inclusive=inclusive)], keys=keys, buckets=buckets)
    actual = {r.id: r.r for r in got.collect()}
    pdf = pd.DataFrame(data, columns=["id", "k", "t", "v"]).astype({"v": "object"})
    assert actual == brute(pdf, keys, kind, inclusive)


def test_smallest_at_or_above(spark):
    probes = spark.createDataFrame([(1, 5), (2, 15), (3, 100), (4, None), (5, 10)], "id int, x long")
    refs = spark.createDataFrame([(10,), (20,), (10,), (None,)], "r long")
    got = {r.id: r.ans for r in smallest_at_or_above(probes, "x", refs, "r", "ans").collect()}
    assert got == {1: 10, 2: 20, 3: None, 4: None, 5: 10}
