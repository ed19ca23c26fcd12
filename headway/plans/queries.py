"""Named queries: each takes a session and a table root and returns a DataFrame.

Parameters that a query needs beyond its tables (a report end date, an
instant) are keyword arguments.  Their defaults come from the data itself:
the newest date of the daily tables for reports, the newest fix time of the
pings for live views.  Each default is one scalar aggregate.

Reports take ``daily_store``: the folder the rollup jobs write.  With it they
read the stored daily tables, pruned to the dates of the window, instead of
deriving them from the message log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import catalogue as cat
from headway.operators import delays, monitoring, pings, reports, rollups, service, tracking
from headway.plans.inputs import Inputs
from headway.sources import messages, offsets, timetable
from headway.sources.messages import PING_COLUMNS, RECORD_KEY
from headway.sources.store import checkpointed

# Typed timetable and catalogue ---------------------------------------------------


def typed_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled arrival per trip stop as wrapped service seconds and clock text."""
    return Inputs(spark, root).stop_times


def timetable_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Timetable rows that cannot give a scheduled arrival, with the reason."""
    return timetable.timetable_rejects(Inputs(spark, root).tables.stop_times())


def timetable_validation(spark: SparkSession, root: str) -> DataFrame:
    """Faults of the timetable that the delay and live jobs would stumble over: dangling ids, missing places, times that run backwards."""
    t = Inputs(spark, root).tables
    return timetable.timetable_problems(t.trips(), t.stop_times(), t.routes(), t.stops(), t.shapes())


def typed_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip with route, service, headsign, direction and shape."""
    return Inputs(spark, root).trips


def typed_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes with their colour as CSS text and as an RGB triple."""
    return timetable.typed_routes(Inputs(spark, root).routes)


def typed_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops with typed coordinates."""
    return Inputs(spark, root).stops


def shape_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ordered polyline of each shape."""
    return Inputs(spark, root).shape_paths


def trip_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each trip with its route's name and colour and its shape's path."""
    return Inputs(spark, root).catalogue


def trip_catalogue_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count per catalogue column and agency."""
    columns = [c for c in cat.CATALOGUE_COLUMNS if c != "agency"]
    return cat.null_profile(Inputs(spark, root).catalogue, ["agency"], columns)


def representative_route_trip(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue trip per route: the least trip id."""
    return Inputs(spark, root).representative


# Messages and pings ----------------------------------------------------------------


def parse_position_messages(spark: SparkSession, root: str) -> DataFrame:
    """One flat typed ping per distinct log record holding a vehicle."""
    return Inputs(spark, root).pings.drop("timezone")


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log records that yield no usable ping, with the first reason."""
    return messages.message_rejects(Inputs(spark, root).messages)


def ping_local_times(spark: SparkSession, root: str) -> DataFrame:
    """Local wall time and date of each timed ping in its agency's zone."""
    return pings.ping_local_times(Inputs(spark, root).pings)


def valid_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings fit for live tracking."""
    return Inputs(spark, root).valid_pings


def stopped_at_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings reporting a vehicle stopped at a stop."""
    return pings.stopped_at_pings(Inputs(spark, root).pings).select(
        "agency", *RECORD_KEY, "trip_id", "route_id", "direction_id", "stop_id",
        "current_stop_sequence", "vehicle_id", "timestamp",
    )


def ping_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, how often each ping field is null or empty."""
    return pings.ping_null_profile(Inputs(spark, root).pings)


def canonical_messages_json(spark: SparkSession, root: str) -> DataFrame:
    """Every ping re-serialised as the producer's JSON entity, all keys present."""
    p = Inputs(spark, root).pings
    return p.select(*RECORD_KEY, messages.canonical_json(p).alias("value"))


# Delays --------------------------------------------------------------------------


def first_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Earliest stopped report per agency, local day, trip, stop and sequence."""
    return Inputs(spark, root).arrivals.drop("timezone")


def scheduled_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """First arrivals matched to their timetable row."""
    return Inputs(spark, root).scheduled.select(*delays.ARRIVAL_COLUMNS, "service_seconds", "arrival_time")


def unscheduled_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Matched arrivals with no usable scheduled time (rejects of the delay job)."""
    return delays.unscheduled_arrivals(Inputs(spark, root).scheduled)


def stop_delay_facts(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay per trip stop from all position messages and the timetable."""
    return Inputs(spark, root).facts


def route_stop_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, day, route and stop: distinct trips, mean and std of delay."""
    return Inputs(spark, root).route_stop_stats


def stop_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip-weighted mean delay per stop."""
    return Inputs(spark, root).stop_daily


def route_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip-weighted mean delay per route."""
    return Inputs(spark, root).route_daily


def agency_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct trips, mean and std of delay per agency."""
    return Inputs(spark, root).agency_daily


def approx_agency_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trips per agency and day."""
    return rollups.approx_agency_daily_trips(Inputs(spark, root).facts)


# Seven-day reports ---------------------------------------------------------------


def _window(inp: Inputs, daily: DataFrame, end_date) -> DataFrame:
    """Daily rows of the report window; without an end date, the newest date's window.

    Finding the newest date needs the daily table once before the report
    itself, so it is checkpointed first and both read the stored copy.
    """
    if end_date is None:
        daily = checkpointed(daily)
        end_date = inp.latest_date(daily)
    return reports.in_window(daily, end_date)


def _stop_period(inp: Inputs, end_date) -> DataFrame:
    return reports.period_means(_window(inp, inp.stop_daily, end_date), "stop_id")


def stop_period_delay(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Seven-day unweighted mean of daily stop means, with summed trips."""
    return _stop_period(Inputs(spark, root, daily_store), end_date).drop("end_date")


def route_period_delay(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Seven-day unweighted mean of daily route means, with summed trips."""
    inp = Inputs(spark, root, daily_store)
    return reports.period_means(_window(inp, inp.route_daily, end_date), "route_id").drop("end_date")


def stop_delay_quartiles(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Exact quartiles and outlier fences of seven-day stop means per agency."""
    return reports.quartiles(_stop_period(Inputs(spark, root, daily_store), end_date)).drop("end_date")


def approx_stop_quartiles(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Sketch-based quartiles and fences of seven-day stop means per agency."""
    return reports.quartiles(_stop_period(Inputs(spark, root, daily_store), end_date), exact=False).drop("end_date")


def stop_outliers_removed(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Seven-day stop means within their agency's IQR fences."""
    period = _stop_period(Inputs(spark, root, daily_store), end_date)
    return reports.drop_outliers(period, reports.quartiles(period)).drop("end_date")


def _stop_report(inp: Inputs, end_date) -> DataFrame:
    return reports.stop_report(inp.stop_daily, inp.stops, windowed=_window(inp, inp.stop_daily, end_date))


def stop_delay_report(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Seven-day stop heat map: outliers removed, scaled, graded, placed."""
    return _stop_report(Inputs(spark, root, daily_store), end_date).drop("end_date")


def stop_heat_points(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Heat-map points of placed stops weighted by scaled delay."""
    return reports.heat_points(_stop_report(Inputs(spark, root, daily_store), end_date)).drop("end_date")


def extreme_stops(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Five latest and earliest stops per agency of the heat map."""
    return reports.stop_extremes(_stop_report(Inputs(spark, root, daily_store), end_date)).drop("end_date")


def route_delay_report(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """Five latest and earliest routes per agency with representative trips."""
    inp = Inputs(spark, root, daily_store)
    return reports.route_report(_window(inp, inp.route_daily, end_date), inp.representative).drop("end_date")


def agency_delay_report(spark: SparkSession, root: str, end_date=None, daily_store: str | None = None) -> DataFrame:
    """The seven daily agency rows up to the end date, newest first, labelled."""
    inp = Inputs(spark, root, daily_store)
    return reports.agency_report(_window(inp, inp.agency_daily, end_date))


def oldest_report_date(spark: SparkSession, root: str, daily_store: str | None = None) -> DataFrame:
    """Earliest agency summary date per registered agency."""
    inp = Inputs(spark, root, daily_store)
    return reports.oldest_dates(inp.agencies, inp.agency_daily).drop("timezone")


def report_date_range(spark: SparkSession, root: str, as_of: int | None = None, daily_store: str | None = None) -> DataFrame:
    """Per agency: label, first and newest reportable date at ``as_of``.

    ``as_of`` defaults to the receipt time of the newest log record.
    """
    inp = Inputs(spark, root, daily_store)
    t = as_of if as_of is not None else inp.newest_receipt()
    return reports.date_range(inp.agencies, inp.agency_daily, t)


def stop_reports_all_dates(spark: SparkSession, root: str, daily_store: str | None = None) -> DataFrame:
    """The stop heat map for every reportable end date, in one pass."""
    inp = Inputs(spark, root, daily_store)
    daily = checkpointed(inp.stop_daily)
    return reports.stop_report(daily, inp.stops, windowed=reports.all_windows(daily))


def route_extremes_all_dates(spark: SparkSession, root: str, daily_store: str | None = None) -> DataFrame:
    """The route extremes for every reportable end date, in one pass."""
    inp = Inputs(spark, root, daily_store)
    return reports.route_report(reports.all_windows(checkpointed(inp.route_daily)), inp.representative)


# Feed and service quality ----------------------------------------------------------


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How long after their fix time records arrive, per agency and hour."""
    inp = Inputs(spark, root)
    return monitoring.feed_freshness(inp.messages, inp.agencies)


def late_record_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far each log partition runs behind the newest fix time it has held."""
    return monitoring.late_record_profile(Inputs(spark, root).valid_pings)


def route_on_time_share(spark: SparkSession, root: str, band: tuple[float, float] = monitoring.ON_TIME) -> DataFrame:
    """Share of on-time arrivals per route and day."""
    return monitoring.route_on_time_share(Inputs(spark, root).facts, band)


def stop_headway_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive trips per stop, route and day, to find bunching."""
    return monitoring.stop_headway_regularity(Inputs(spark, root).arrivals)


def timetable_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where arrivals fail to find their timetable row, the usual sign of an outdated timetable."""
    inp = Inputs(spark, root)
    return monitoring.timetable_match_audit(inp.arrivals, inp.stop_times)


def segment_run_times(spark: SparkSession, root: str) -> DataFrame:
    """Observed against scheduled time between stops by hour of day, to mend the timetable."""
    return service.segment_run_times(Inputs(spark, root).facts)


def expected_arrivals(spark: SparkSession, root: str, as_of: list[int] | None = None) -> DataFrame:
    """Arrival boards at the instants ``as_of``, by default noon of every day with facts in each agency's zone."""
    inp = Inputs(spark, root)
    facts = checkpointed(inp.facts) if as_of is None else inp.facts  # read again for the days they cover
    if as_of is None:
        instants = service.noons(facts, inp.agencies)
    else:
        instants = inp.agencies.select("agency", F.explode(F.lit(as_of).cast("array<bigint>")).alias("as_of"))
    return service.expected_arrivals(facts, inp.stop_times, instants)


def route_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How far vehicles stray from their trip's path, to find detours and wrong assignments."""
    inp = Inputs(spark, root)
    return service.route_deviation(inp.valid_pings, inp.agencies, inp.trips, inp.routes, inp.shape_paths)


# Read positions ------------------------------------------------------------------


def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    """Start offset per log partition for the next incremental run."""
    inp = Inputs(spark, root)
    return offsets.resume_positions(inp.messages, inp.marks)


def unprocessed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Log records not yet read by the incremental delay job."""
    inp = Inputs(spark, root)
    return offsets.unprocessed(inp.messages, offsets.resume_positions(inp.messages, inp.marks))


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Next read position per partition after all records, merged with saves."""
    inp = Inputs(spark, root)
    return offsets.high_water_marks(inp.messages, inp.marks)




# Live fleet ----------------------------------------------------------------------


def _gate(inp: Inputs) -> DataFrame:
    return tracking.movement_gate(inp.valid_pings)


def movement_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate decision for every valid ping: start, move, stale, jitter or jump."""
    return _gate(Inputs(spark, root)).select(*tracking.GATE_COLUMNS)


def track_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per vehicle track: span, accepted points, rejections by reason."""
    return tracking.track_summary(_gate(Inputs(spark, root)))


def live_fleet_state(spark: SparkSession, root: str) -> DataFrame:
    """Final per-vehicle state after all records (batch form of the live stream)."""
    return tracking.fleet_state(_gate(Inputs(spark, root)))


def vehicle_trails(spark: SparkSession, root: str) -> DataFrame:
    """Last five accepted positions of each vehicle's current track, newest first."""
    s = tracking.fleet_state(_gate(Inputs(spark, root)))
    return s.select("agency", "vehicle_id", "trail", F.size("trail").alias("n_points"))


def latest_bearing(spark: SparkSession, root: str) -> DataFrame:
    """Newest known heading within each vehicle's current track, else 0."""
    s = tracking.fleet_state(_gate(Inputs(spark, root)))
    return s.select("agency", "vehicle_id", F.coalesce("bearing", F.lit(0.0)).alias("bearing"))


def latest_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked vehicle's newest named trip and route, each on its own."""
    s = tracking.fleet_state(_gate(Inputs(spark, root)))
    return s.select("agency", "vehicle_id", "trip_id", "route_id")


def _active_state(inp: Inputs, as_of) -> DataFrame:
    """Vehicle states still live at ``as_of``, by default the newest fix time of the valid pings.

    The gate decides on each ping by earlier ones alone, so later pings are left
    out before it runs.
    """
    if as_of is None:
        as_of = inp.newest_ping()
    known = inp.valid_pings.filter(F.col("timestamp") <= F.lit(as_of))
    return tracking.active(tracking.fleet_state(tracking.movement_gate(known), as_of=as_of), as_of)


def active_vehicles(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Vehicles whose track has not expired at ``as_of`` (default: newest fix)."""
    s = _active_state(Inputs(spark, root), as_of)
    return s.select("agency", "vehicle_id", "track_start", "expires_at", "last_timestamp")


def live_fleet_view(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Fleet snapshot at ``as_of``: trail, heading, clock label, route and colour."""
    inp = Inputs(spark, root)
    return tracking.live_view(_active_state(inp, as_of), inp.catalogue, inp.agencies)


def fleet_count(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Vehicles shown in the live view per agency at ``as_of``."""
    inp = Inputs(spark, root)
    return tracking.fleet_count(live_fleet_view(spark, root, as_of), inp.agencies)


def fleet_count_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with a live track per agency at every minute of the record span."""
    v = Inputs(spark, root).valid_pings
    return tracking.fleet_count_timeline(v, tracking.track_starts(v))

__all__ = sorted(
    n for n, f in list(globals().items())
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", None) == __name__
)
