"""GTFS text files read by header: reordered columns, quotes, CRLF, leading zeros."""

from __future__ import annotations

from headway.plans import jobs
from headway.sources import timetable
from headway.sources.tables import combine_agencies, read_csv_table
from tests.conftest import rows


def test_routes_file(spark, workdir):
    # Made-up routes file for the test, in the layout GTFS producers write.
    text = ('route_color,route_id,route_short_name,route_long_name,route_type\r\n'
            '371D4F,007,7,"Main St ""Express"", Downtown",3\r\n'
            '000000,0A,0A,,3\r\n'
            ',EXPRESS5,,"North, South",3\r\n')
    path = workdir + "/routes.txt"
    with open(path, "w", newline="") as f:
        f.write(text)
    r = {x["route_id"]: x for x in rows(timetable.typed_routes(read_csv_table(spark, path, "routes", "A")))}
    assert set(r) == {"007", "0A", "EXPRESS5"}
    assert r["007"]["route_long_name"] == 'Main St "Express", Downtown' and r["007"]["rgb"] == [55, 29, 79]
    assert r["0A"]["route_color_css"] == "#000000" and r["EXPRESS5"]["route_color_css"] is None
    assert all(x["agency"] == "A" for x in r.values())


def test_combine_agencies(spark):
    a = spark.createDataFrame([("T1",)], "trip_id string")
    b = spark.createDataFrame([("T1", "x")], "trip_id string, extra string")
    out = rows(combine_agencies({"A": a, "B": b}), "agency")
    assert [(x["agency"], x["trip_id"], x["extra"]) for x in out] == [("A", "T1", None), ("B", "T1", "x")]


def test_import_of_published_files(spark, workdir):
    # Made-up timetable files for the test, with columns in different orders.
    files = {
        "trips": 'trip_headsign,trip_id,route_id\n"  Main, ""A""\nSt ",001,NA\nnull,002,\n',
        "routes": "route_short_name,route_id\n07,NA\n",
        "stops": "stop_lat,stop_id,stop_lon,stop_name\n1.5,0x,2,\u00c9cole\n",
        "stop_times": "stop_sequence,trip_id,stop_id,arrival_time\n1,001,0x,7:00:00\n2,002,0X,\n3,,0x,8:00:00\n4,001,,8:00:00\n",
    }
    for name, text in files.items():
        with open(f"{workdir}/{name}.txt", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = [tuple(r.values()) for r in rows(jobs.import_timetable(spark, {"A": workdir}, workdir + "/store"), "trip_id")]
    assert got == [("A", "001", "0x", 1, "07:00:00", "NA", '  Main, "A"\nSt ', "07", "\u00c9cole", 1.5, 2.0),
                   ("A", "002", "0X", 2, None, None, "null", None, None, None, None)]
    assert spark.read.parquet(workdir + "/store/stop_times").count() == 2
