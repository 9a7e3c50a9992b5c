"""The block-wise ordered scan against a plain running total, on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.operators.ordered import Prefix, blocked_prefix

rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 400), st.integers(-5, 50)),
    min_size=0, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=20, deadline=None)
@given(data=rows, block=st.integers(1, 50))
def test_blocked_prefix_equals_running_aggregates(spark, data, block):
    df = spark.createDataFrame(data, "g int, pos int, v int")
    got = blocked_prefix(
        df, ["g"], F.floor(F.col("pos") / block), ["pos"],
        [Prefix("run_sum", F.col("v")), Prefix("prev_pos", F.col("pos"), "max", inclusive=False),
         Prefix("run_max", F.col("v"), "max")],
    ).collect()
    want = {}
    for g in {r[0] for r in data}:
        total, prev, best = 0, None, None
        for _, pos, v in sorted(r for r in data if r[0] == g):
            total += v
            best = v if best is None else max(best, v)
            want[(g, pos)] = (total, prev, best)
            prev = pos
    assert {(r.g, r.pos): (r.run_sum, r.prev_pos, r.run_max) for r in got} == want
