"""Decoding of position messages: typing rules, reject reasons, JSON round trip."""

from __future__ import annotations

from headway.plans import queries as q
from headway.plans.inputs import Inputs
from headway.sources import messages
from tests.conftest import rows

AGENCIES = [("A", "a", "America/Phoenix", 33.4, -112.0, "t-a")]

# Made-up log records for the test, covering the producers' variants.
VALUES = [
    '{"id":"e1","vehicle":{"trip":{"tripId":"T1","routeId":"R1","directionId":0},'
    '"position":{"latitude":33.4,"longitude":-112.0,"bearing":90.0,"odometer":null,"speed":0.0},'
    '"currentStopSequence":1,"currentStatus":1,"timestamp":"1704207750","stopId":"S1",'
    '"vehicle":{"id":"V1","label":"101"}}}',
    '{"id":"e2","vehicle":{"currentStopSequence":"7","currentStatus":"STOPPED_AT","timestamp":1704207751,'
    '"vehicle":{"id":"V2"},"occupancyStatus":"FULL"}}',
    '{"id":"e3","vehicle":{"timestamp":"1772446468.0","vehicle":{"id":"V3"}}}',
    '{"id":"e4","vehicle":{"timestamp":"NaN","vehicle":{"id":"V4"}}}',
    '{"id":"e5","vehicle":{"timestamp":"1704207752","vehicle":{"id":null}}}',
    '{"id":"e6","vehicle":{"timestamp":"1704207753","trip":{"tripId":""},"vehicle":{"id":"0","label":"N\\u00ba 1"}}}',
    '{"id":"e7","vehicle":{"trip":{"tripId":"T9"',
    '[1,2]',
    '{"id":"e9"}',
    '{"id":"e10","vehicle":"x"}',
    '{"id":"e11","vehicle":{"timestamp":1704207754.0,"vehicle":{"id":"V11"}}}',
]


def _messages(spark):
    recs = [("t-a", 0, i, None, 0, None, v.encode()) for i, v in enumerate(VALUES)]
    recs.append(recs[0])  # a record stored twice
    schema = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
    return spark.createDataFrame(recs, schema)


def test_parse_and_reject(spark):
    msgs = _messages(spark)
    ag = spark.createDataFrame(AGENCIES, "agency string, city string, timezone string, lat double, lon double, topic string")
    pings = {r["offset"]: r for r in rows(messages.parse_position_messages(msgs, ag))}
    assert sorted(pings) == [0, 1, 2, 3, 4, 5, 10]
    p0 = pings[0]
    assert (p0["agency"], p0["trip_id"], p0["direction_id"], p0["current_status"], p0["timestamp"]) == (
        "A", "T1", "0", "1", 1704207750)
    assert p0["current_stop_sequence"] == 1 and p0["odometer"] is None and p0["lat"] == 33.4
    p1 = pings[1]
    assert (p1["current_stop_sequence"], p1["current_status"], p1["timestamp"], p1["trip_id"]) == (7, "STOPPED_AT", 1704207751, None)
    assert pings[2]["timestamp"] is None and pings[3]["timestamp"] is None and pings[10]["timestamp"] is None
    assert pings[5]["trip_id"] == "" and pings[5]["label"] == "Nº 1" and pings[5]["vehicle_id"] == "0"
    rej = {r["offset"]: r["reason"] for r in rows(messages.message_rejects(msgs))}
    assert rej == {2: "no_timestamp", 3: "no_timestamp", 4: "no_vehicle_id", 6: "bad_json",
                   7: "no_vehicle", 8: "no_vehicle", 9: "no_vehicle", 10: "no_timestamp"}


def test_canonical_json_round_trip(spark):
    msgs = _messages(spark)
    ag = spark.createDataFrame(AGENCIES, "agency string, city string, timezone string, lat double, lon double, topic string")
    pings = messages.parse_position_messages(msgs, ag)
    out = pings.select("topic", "partition", "offset", "timestamp", messages.canonical_json(pings).alias("v"))
    again = messages.parse_position_messages(
        out.selectExpr("topic", "partition", "offset", "cast(null as timestamp) as timestamp",
                       "0 as timestampType", "cast(null as binary) as key", "cast(v as binary) as value"), ag)
    key = ("topic", "partition", "offset")
    assert rows(again, *key) == rows(pings, *key)


def test_every_record_is_a_ping_or_a_reject(spark, odd):
    pings = q.parse_position_messages(spark, odd)
    ok = pings.filter("timestamp is not null and vehicle_id is not null").select("topic", "partition", "offset")
    rej = q.message_rejects(spark, odd).select("topic", "partition", "offset")
    allrec = Inputs(spark, odd).messages.select("topic", "partition", "offset").distinct()
    assert ok.intersect(rej).count() == 0
    assert ok.union(rej).exceptAll(allrec).count() == 0 and allrec.exceptAll(ok.union(rej)).count() == 0


def test_local_times_and_stopped(spark, sf001):
    lt = q.ping_local_times(spark, sf001)
    assert lt.filter("local_ts is null or local_date is null").count() == 0
    st = q.stopped_at_pings(spark, sf001)
    p = q.parse_position_messages(spark, sf001)
    assert st.count() == p.filter("current_status in ('STOPPED_AT', '1')").count()
    prof = {(r["agency"], r["column_name"]): r for r in rows(q.ping_null_profile(spark, sf001))}
    n = p.groupBy("agency").count().collect()
    for r in n:
        assert prof[(r["agency"], "trip_id")]["rows"] == r["count"]
    assert prof[(n[0]["agency"], "lat")]["empties"] == 0
