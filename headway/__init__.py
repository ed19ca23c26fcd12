"""Transit delay and live-fleet analytics as Spark DataFrame transformations.

The package turns vehicle position messages (GTFS-Realtime entities as JSON in a
message log) and static GTFS timetables into per-stop arrival delays, daily
stop/route/agency summaries, seven-day reliability reports, and a live view of
each vehicle with GPS noise removed.  Every operator is a function from
DataFrames to a DataFrame, so many agencies and days run in one plan.

Layout:

* ``functions``  column expressions (clock text, time zones, geometry, labels)
* ``sources``    readers and writers of the raw tables and the stores
* ``operators``  the relational work: parsing, delays, rollups, reports, tracking
* ``plans``      the jobs and named queries that compose the operators
* ``streaming``  the same jobs on a Structured Streaming source
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
