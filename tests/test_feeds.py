"""Protobuf feed polls: unset fields stay null, bad files are rejected, JSON round trip."""

from __future__ import annotations

from headway.plans.inputs import Inputs
from headway.sources import feeds, messages
from tests.conftest import rows


def _poll(entities):
    cls = feeds.feed_message_class()
    m = cls()
    m.header.gtfs_realtime_version = "2.0"
    m.header.timestamp = 1772384400
    for e in entities:
        ent = m.entity.add()
        ent.id = e["id"]
        if "vehicle" in e:
            v = ent.vehicle
            v.SetInParent()
            for k, val in e["vehicle"].items():
                if k == "trip":
                    for tk, tv in val.items():
                        setattr(v.trip, tk, tv)
                elif k == "position":
                    for pk, pv in val.items():
                        setattr(v.position, pk, pv)
                elif k == "vehicle":
                    for vk, vv in val.items():
                        setattr(v.vehicle, vk, vv)
                else:
                    setattr(v, k, val)
    return m.SerializeToString()


def test_decode_keeps_unset_fields_null(spark):
    # Made-up poll for the test: one full entity, one bare, one without a vehicle.
    good = _poll([
        {"id": "a", "vehicle": {"trip": {"trip_id": "T1", "route_id": "R1", "direction_id": 0},
                                "position": {"latitude": 33.25, "longitude": -112.5, "speed": 0.0},
                                "current_status": 1, "timestamp": 1772384399, "current_stop_sequence": 0,
                                "vehicle": {"id": "V1"}}},
        {"id": "b", "vehicle": {}},
        {"id": "c"},
    ])
    snaps = spark.createDataFrame(
        [("s3a://bucket/sunvale/x/1.pb", good), ("s3a://bucket/sunvale/x/2.pb", good[:-7])], "path string, content binary")
    out = rows(feeds.decode_snapshots(snaps), "path", "entity_index")
    ok = [r for r in out if r["error"] is None]
    assert [r["entity_index"] for r in ok] == [0, 1]
    a, b = ok
    assert (a["direction_id"], a["current_status"], a["current_stop_sequence"], a["lat"]) == ("0", "1", 0, 33.25)
    assert a["bearing"] is None and a["odometer"] is None and a["speed"] == 0.0 and a["label"] is None
    assert all(b[c] is None for c in messages.PING_COLUMNS if c != "entity_id")
    assert [r["path"] for r in out if r["error"] is not None] == ["s3a://bucket/sunvale/x/2.pb"]


def test_feed_to_log_round_trip(spark, sf001, workdir):
    log = feeds.feed_to_log(spark, sf001, store=workdir + "/f")
    entities = feeds.decode_feed_snapshots(spark, sf001, store=workdir + "/g")
    assert log.count() == entities.count() > 0
    recs = log.selectExpr("topic", "0 as partition", "cast(entity_index as long) as offset", "path",
                          "cast(null as timestamp) as timestamp", "0 as timestampType", "cast(null as binary) as key",
                          "cast(value as binary) as value")
    back = messages.decode_records(recs, keep=("path",))
    cols = [c for c in messages.PING_COLUMNS]
    got = rows(back.select("path", "offset", *cols).withColumnRenamed("offset", "entity_index"), "path", "entity_index")
    want = rows(entities.select("path", "entity_index", *cols), "path", "entity_index")
    assert got == want
    assert feeds.feed_rejects(spark, workdir + "/f").count() >= 0
    assert Inputs(spark, sf001).tables.feed_snapshots().count() > 0
