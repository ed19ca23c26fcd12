"""Properties: the gate equals the sequential rules on random tracks, whatever the grouping."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headway.operators import tracking
from tests.conftest import rows
from tests.test_tracking import VALID, brute_force_gate

# Made-up pings for the test: a few vehicles, times with ties and gaps around
# the 300 s track limit, small and large moves, repeated positions and copies.
ping = st.tuples(
    st.sampled_from(["V1", "V2", "0"]),
    st.integers(min_value=0, max_value=1500),
    st.sampled_from([0.0, 0.00002, 0.00006, 0.0005, 0.02]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ping, min_size=1, max_size=60), st.integers(min_value=1, max_value=40))
def test_gate_matches_rules(spark, pts, limit):
    data = []
    lat = 33.4
    for i, (v, t, step) in enumerate(pts):
        lat += step
        data.append(("A", "t", i % 2, i, v, t, round(lat, 7), -112.0, None, None, "T", "R"))
    data.append(data[0])  # a record stored twice
    valid = spark.createDataFrame(data, VALID)
    want = brute_force_gate(rows(valid.dropDuplicates(["topic", "partition", "offset"])))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)  # tracks run on from batch to batch
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["track_start"]) for r in rows(tracking.movement_gate(valid))}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want
