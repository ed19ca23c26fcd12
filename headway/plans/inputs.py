"""Shared derived inputs of the named queries over one table root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import catalogue, delays, pings, rollups
from headway.sources import messages, timetable
from headway.sources.store import read_store
from headway.sources.tables import Tables


class Inputs:
    """Lazily built DataFrames over the raw tables of ``root``.

    Nothing here runs a job; each property is a plan that Catalyst optimises
    together with whatever query uses it.
    """

    def __init__(self, spark: SparkSession, root: str, daily_store: str | None = None, timetable_store: str | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.daily_store = daily_store.rstrip("/") if daily_store else None
        self.timetable_store = timetable_store.rstrip("/") if timetable_store else None

    def _stored_daily(self, table: str) -> DataFrame:
        """A daily table written by the rollup jobs (partitioned by agency and date)."""
        from headway.plans.jobs import read_daily

        return read_daily(self.spark, self.daily_store, table)

    # raw tables --------------------------------------------------------------
    @cached_property
    def agencies(self) -> DataFrame:
        return self.tables.agencies()

    @cached_property
    def messages(self) -> DataFrame:
        return self.tables.position_messages()

    @cached_property
    def marks(self) -> DataFrame:
        return self.tables.offset_marks()

    # pings ---------------------------------------------------------------------
    @cached_property
    def pings(self) -> DataFrame:
        """Parsed pings, one per distinct record."""
        return messages.parse_position_messages(self.messages, self.agencies)

    @cached_property
    def pings_with_copies(self) -> DataFrame:
        """Parsed pings without record de-duplication (for operators that need none)."""
        return messages.parse_position_messages(self.messages, self.agencies, distinct=False)

    @cached_property
    def valid_pings(self) -> DataFrame:
        return pings.valid_pings(self.pings)

    # timetable and catalogue ---------------------------------------------------
    @cached_property
    def stop_times(self) -> DataFrame:
        """The typed timetable: that of the root's table, or one that was imported into a store."""
        typed = timetable.typed_stop_times(self.tables.stop_times())
        return read_store(self.spark, f"{self.timetable_store}/stop_times", typed.schema) if self.timetable_store else typed

    @cached_property
    def trips(self) -> DataFrame:
        return timetable.typed_trips(self.tables.trips())

    @cached_property
    def routes(self) -> DataFrame:
        return self.tables.routes()

    @cached_property
    def stops(self) -> DataFrame:
        return timetable.typed_stops(self.tables.stops())

    @cached_property
    def shape_paths(self) -> DataFrame:
        return catalogue.shape_paths(timetable.shape_points(self.tables.shapes()))

    @cached_property
    def catalogue(self) -> DataFrame:
        return catalogue.trip_catalogue(self.trips, self.routes, self.shape_paths)

    @cached_property
    def representative(self) -> DataFrame:
        return catalogue.representative_route_trip(self.trips, self.routes, self.shape_paths)

    # delays and rollups ----------------------------------------------------------
    @cached_property
    def arrivals(self) -> DataFrame:
        return delays.first_arrivals(self.pings_with_copies)

    @cached_property
    def scheduled(self) -> DataFrame:
        return delays.scheduled_arrivals(self.arrivals, self.stop_times)

    @cached_property
    def facts(self) -> DataFrame:
        return delays.delay_facts(self.scheduled)

    @cached_property
    def route_stop_stats(self) -> DataFrame:
        return rollups.route_stop_daily_stats(self.facts)

    @cached_property
    def stop_daily(self) -> DataFrame:
        if self.daily_store:
            return self._stored_daily("stop_mean_delay")
        return rollups.stop_daily_delay(self.route_stop_stats)

    @cached_property
    def route_daily(self) -> DataFrame:
        if self.daily_store:
            return self._stored_daily("route_mean_delay")
        return rollups.route_daily_delay(self.route_stop_stats)

    @cached_property
    def agency_daily(self) -> DataFrame:
        if self.daily_store:
            return self._stored_daily("agency_mean_delay")
        return rollups.agency_daily_delay(self.facts)

    # parameters ----------------------------------------------------------------
    def latest_date(self, daily: DataFrame):
        """Newest date of a daily table: the default report end date."""
        return daily.agg(F.max("date")).first()[0]

    def newest_receipt(self) -> int | None:
        """Epoch second at which the log received its newest record."""
        v = self.messages.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
        return None if v is None else int(v)

    def newest_ping(self) -> int | None:
        """Newest fix time among valid pings: the default instant of live views."""
        v = pings.valid_pings(self.pings_with_copies).agg(F.max("timestamp")).first()[0]
        return None if v is None else int(v)
