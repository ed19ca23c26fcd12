"""The stored track history against tracks made from the whole log at once."""

from __future__ import annotations

import random

import pytest

from headway.operators import history
from headway.operators.pings import valid_pings
from headway.operators.tracking import TRACK, movement_gate, track_summary
from headway.plans import queries as q
from headway.plans import tracks
from headway.sources import messages
from headway.sources.tables import Tables
from tests.conftest import rows

PING = "agency string, topic string, partition int, offset long, vehicle_id string, timestamp long, lat double, lon double, " \
       "speed double, bearing double, trip_id string, route_id string, late boolean"


def _differences(old, new):
    """What changed between two lists of tracks, found by plain comparison."""
    old, new = ({tuple(r[c] for c in TRACK): r for r in side} for side in (old, new))
    kinds = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old | new if old.get(k) != new.get(k)}
    return [{**(new.get(k) or old[k]), "change": kind} for k, kind in sorted(kinds.items())]


def test_only_reaches_are_gated_again(spark):
    """Made-up vehicles with gaps of all sizes; any of their pings can come late."""
    rng, data = random.Random(5), []
    for v in range(150):
        at, share = 10_000, rng.choice([0.02, 0.2, 0.9])
        for n in range(rng.randint(1, 60)):
            at += rng.choice([0, 7, 40, 150, 299, 300, 301, 5000])
            data.append(("a", "t", v, n, f"v{v}", at, 33 + rng.randint(0, 30) / 10_000, -112.0, None, None, None, None, rng.random() < share))
    pings = spark.createDataFrame(data, PING).repartition(4).persist()
    late, early = pings.filter("late").drop("late"), pings.filter("not late").drop("late")
    old = history.tracks_with_ends(early).persist()
    reaches = history.altered_reaches(late, old).persist()
    got = rows(history.track_changes(old, pings.drop("late"), reaches), *TRACK)
    assert got == _differences(rows(old), rows(history.tracks_with_ends(pings.drop("late"))))
    assert {r["change"] for r in got} == {"added", "changed", "removed"}
    assert history.within(pings, reaches, "timestamp").count() < pings.count()


def test_refresh_equals_tracks_of_the_whole_log(spark, sf001, workdir, monkeypatch):
    tables = Tables(spark, sf001)
    starts = q.resume_positions(spark, sf001).select("topic", "partition", "start_offset")
    known = tables.position_messages().join(starts, ["topic", "partition"]).filter("offset < start_offset").drop("start_offset")
    whole = rows(q.track_summary(spark, sf001), *TRACK)
    valid = valid_pings(messages.parse_position_messages(known, tables.agencies()))
    want = _differences(rows(track_summary(movement_gate(valid))), whole)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):  # once the changes are stored
        m.setattr(tracks.jobs, "save_positions", stop)
        tracks.track_history_refresh(spark, sf001, workdir)
    assert rows(tracks.track_history_refresh(spark, sf001, workdir), *TRACK) == want
    columns = [*TRACK, *history.SUMMARY]
    assert rows(tracks.read_tracks(spark, workdir).select(*columns), *TRACK) == whole
    assert tracks.track_history_refresh(spark, sf001, workdir).isEmpty()
    assert rows(tracks.read_tracks(spark, workdir).select(*columns), *TRACK) == whole
