"""Message decoding checked field by field against Python's json module on whole tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from headway.plans import queries as q
from tests.conftest import rows

DIGITS = re.compile(r"[0-9]+")


def _text(v):
    """A JSON scalar as the text a string field holds."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(v, bits=63):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if 0 <= v < 2 ** bits else None
    if isinstance(v, str) and DIGITS.fullmatch(v):
        n = int(v)
        return n if n < 2 ** bits else None
    return None


def expected(value: bytes):
    try:
        o = json.loads(value.decode("utf-8"))
    except Exception:
        return "bad_json", None
    if not isinstance(o, dict) or not isinstance(o.get("vehicle"), dict):
        return "no_vehicle", None
    v = o["vehicle"]
    trip = v.get("trip") if isinstance(v.get("trip"), dict) else {}
    pos = v.get("position") if isinstance(v.get("position"), dict) else {}
    veh = v.get("vehicle") if isinstance(v.get("vehicle"), dict) else {}
    ping = {
        "entity_id": _text(o.get("id")), "trip_id": _text(trip.get("tripId")), "route_id": _text(trip.get("routeId")),
        "direction_id": _text(trip.get("directionId")), "lat": _num(pos.get("latitude")), "lon": _num(pos.get("longitude")),
        "bearing": _num(pos.get("bearing")), "odometer": _num(pos.get("odometer")), "speed": _num(pos.get("speed")),
        "timestamp": _int(v.get("timestamp")), "stop_id": _text(v.get("stopId")),
        "current_status": _text(v.get("currentStatus")), "current_stop_sequence": _int(v.get("currentStopSequence"), 31),
        "vehicle_id": _text(veh.get("id")), "label": _text(veh.get("label")),
    }
    if ping["timestamp"] is None:
        return "no_timestamp", ping
    if ping["vehicle_id"] is None:
        return "no_vehicle_id", ping
    return None, ping


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_decoding_matches_json_module(spark, data_dir, table_set):
    root = str(data_dir / table_set)
    t = pq.read_table(f"{root}/position_messages.parquet", columns=["topic", "partition", "offset", "value"]).to_pylist()
    want_pings, want_rejects = {}, {}
    for r in t:
        key = (r["topic"], r["partition"], r["offset"])
        reason, ping = expected(r["value"])
        if ping is not None:
            want_pings[key] = ping
        if reason is not None:
            want_rejects[key] = reason
    got = {(r["topic"], r["partition"], r["offset"]): {k: r[k] for k in want_pings[next(iter(want_pings))]}
           for r in rows(q.parse_position_messages(spark, root))}
    assert got == want_pings
    rej = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in rows(q.message_rejects(spark, root))}
    assert rej == want_rejects
