"""DuckDB statements that state what some queries return, gathered by name.

Each statement lives beside the code of its query and reads the raw tables
as views named after them; statements of later steps are built from those of
earlier ones.  Tests compare each query with its statement.
"""

from __future__ import annotations

from headway.operators.delays import (
    FIRST_ARRIVALS_SQL,
    SCHEDULED_ARRIVALS_SQL,
    STOP_DELAY_FACTS_SQL,
    UNSCHEDULED_ARRIVALS_SQL,
)
from headway.operators.catalogue import TRIP_CATALOGUE_NULLS_SQL
from headway.operators.pings import PING_LOCAL_TIMES_SQL, PING_NULL_PROFILE_SQL, STOPPED_AT_PINGS_SQL, VALID_PINGS_SQL
from headway.operators.tracking import (
    ACTIVE_VEHICLES_SQL,
    FLEET_COUNT_SQL,
    FLEET_COUNT_TIMELINE_SQL,
    LATEST_ASSIGNMENT_SQL,
    LATEST_BEARING_SQL,
    MOVEMENT_GATE_SQL,
    TRACK_SUMMARY_SQL,
)
from headway.operators.reports import (
    EXTREME_STOPS_SQL,
    OLDEST_REPORT_DATE_SQL,
    REPORT_DATE_RANGE_SQL,
    ROUTE_PERIOD_DELAY_SQL,
    STOP_DELAY_REPORT_SQL,
    STOP_HEAT_POINTS_SQL,
    STOP_DELAY_QUARTILES_SQL,
    STOP_OUTLIERS_REMOVED_SQL,
    STOP_PERIOD_DELAY_SQL,
)
from headway.operators.rollups import (
    AGENCY_DAILY_DELAY_SQL,
    ROUTE_DAILY_DELAY_SQL,
    ROUTE_STOP_DAILY_STATS_SQL,
    STOP_DAILY_DELAY_SQL,
)
from headway.plans.jobs import DAILY_ROLLUP_JOB_SQL
from headway.sources.messages import MESSAGE_REJECTS_SQL, PINGS_SQL
from headway.sources.offsets import AFTER_EXPIRY_SQL, HIGH_WATER_MARKS_SQL, RESUME_POSITIONS_SQL, UNPROCESSED_MESSAGES_SQL
from headway.sources.timetable import (
    TIMETABLE_PROBLEMS_SQL,
    TIMETABLE_REJECTS_SQL,
    TYPED_ROUTES_SQL,
    TYPED_STOP_TIMES_SQL,
    TYPED_STOPS_SQL,
    TYPED_TRIPS_SQL,
)


def _fill(template: str, **parts: str) -> str:
    for k, v in parts.items():
        template = template.replace("{" + k + "}", v)
    return template


_PINGS = _fill(PINGS_SQL, records="position_messages")
_UNREAD = _fill(UNPROCESSED_MESSAGES_SQL, starts=RESUME_POSITIONS_SQL)
_FIRST = _fill(FIRST_ARRIVALS_SQL, pings=_PINGS)
_SCHEDULED = _fill(SCHEDULED_ARRIVALS_SQL, first=_FIRST, timetable=TYPED_STOP_TIMES_SQL)
_FACTS = _fill(STOP_DELAY_FACTS_SQL, scheduled=_SCHEDULED)
_STATS = _fill(ROUTE_STOP_DAILY_STATS_SQL, facts=_FACTS)
_STOP_DAILY = _fill(STOP_DAILY_DELAY_SQL, stats=_STATS)
_AGENCY_DAILY = _fill(AGENCY_DAILY_DELAY_SQL, facts=_FACTS)
_PERIOD = _fill(STOP_PERIOD_DELAY_SQL, daily=_STOP_DAILY)
_QUARTILES = _fill(STOP_DELAY_QUARTILES_SQL, period=_PERIOD)
_VALID = _fill(VALID_PINGS_SQL, pings=_PINGS)
_GATE = _fill(MOVEMENT_GATE_SQL, valid=_VALID)
_ACTIVE = _fill(ACTIVE_VEHICLES_SQL, gate=_GATE, valid=_VALID)
_CATALOGUE_TRIPS = (
    f"SELECT t.agency, t.trip_id FROM ({TYPED_TRIPS_SQL}) t JOIN routes r ON r.agency = t.agency AND r.route_id = t.route_id"
)
_KEPT = _fill(STOP_OUTLIERS_REMOVED_SQL, period=_PERIOD, quartiles=_QUARTILES)
_REPORT = _fill(STOP_DELAY_REPORT_SQL, kept=_KEPT, stops=TYPED_STOPS_SQL)


def _strip_zone(sql: str) -> str:
    """The statement without its internal time-zone column."""
    return f"SELECT * EXCLUDE (timezone) FROM ({sql})"


ORACLES: dict[str, str] = {
    "typed_stop_times": TYPED_STOP_TIMES_SQL,
    "timetable_rejects": TIMETABLE_REJECTS_SQL,
    "typed_stops": TYPED_STOPS_SQL,
    "timetable_validation": _fill(TIMETABLE_PROBLEMS_SQL, stops=TYPED_STOPS_SQL),
    "resume_after_expiry": _fill(AFTER_EXPIRY_SQL, starts=RESUME_POSITIONS_SQL),
    "resume_positions": RESUME_POSITIONS_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "valid_pings": _VALID,
    "movement_gate": _GATE,
    "track_summary": _fill(TRACK_SUMMARY_SQL, gate=_GATE),
    "latest_bearing": _fill(LATEST_BEARING_SQL, gate=_GATE, valid=_VALID),
    "latest_assignment": _fill(LATEST_ASSIGNMENT_SQL, gate=_GATE, valid=_VALID),
    "active_vehicles": _ACTIVE,
    "fleet_count": _fill(FLEET_COUNT_SQL, active=_ACTIVE, gate=_GATE, valid=_VALID, catalogue_trips=_CATALOGUE_TRIPS),
    "fleet_count_timeline": _fill(FLEET_COUNT_TIMELINE_SQL, valid=_VALID, gate=_GATE),
    "stopped_at_pings": _fill(STOPPED_AT_PINGS_SQL, pings=_PINGS),
    "ping_local_times": _fill(PING_LOCAL_TIMES_SQL, pings=_PINGS),
    "first_arrivals": _strip_zone(_FIRST),
    "scheduled_arrivals": _strip_zone(_SCHEDULED),
    "unscheduled_arrivals": _fill(UNSCHEDULED_ARRIVALS_SQL, scheduled=_SCHEDULED),
    "stop_delay_facts": _FACTS,
    "route_stop_daily_stats": _STATS,
    "stop_daily_delay": _STOP_DAILY,
    "route_daily_delay": _fill(ROUTE_DAILY_DELAY_SQL, stats=_STATS),
    "agency_daily_delay": _AGENCY_DAILY,
    "stop_period_delay": _PERIOD,
    "stop_delay_quartiles": _QUARTILES,
    "stop_outliers_removed": _KEPT,
    "stop_delay_report": _REPORT,
    "stop_heat_points": _fill(STOP_HEAT_POINTS_SQL, report=_REPORT),
    "extreme_stops": _fill(EXTREME_STOPS_SQL, report=_REPORT),
    "route_period_delay": _fill(ROUTE_PERIOD_DELAY_SQL, daily=_fill(ROUTE_DAILY_DELAY_SQL, stats=_STATS)),
    "parse_position_messages": _strip_zone(_PINGS),
    "deduped_delay_facts": _FACTS,
    "streaming_stop_delays": _FACTS,
    "rollup_backfill": _AGENCY_DAILY,
    "daily_rollup_job": _fill(DAILY_ROLLUP_JOB_SQL, stop_daily=_STOP_DAILY),
    "hourly_stop_delays": _fill(
        STOP_DELAY_FACTS_SQL,
        scheduled=_fill(
            SCHEDULED_ARRIVALS_SQL,
            first=_fill(FIRST_ARRIVALS_SQL, pings=_fill(PINGS_SQL, records=f"({_UNREAD})")),
            timetable=TYPED_STOP_TIMES_SQL,
        ),
    ),
    "message_rejects": MESSAGE_REJECTS_SQL,
    "oldest_report_date": _fill(OLDEST_REPORT_DATE_SQL, agency_daily=_AGENCY_DAILY),
    "report_date_range": _fill(REPORT_DATE_RANGE_SQL, agency_daily=_AGENCY_DAILY),
    "typed_trips": TYPED_TRIPS_SQL,
    "ping_null_profile": _fill(PING_NULL_PROFILE_SQL, pings=_PINGS),
    "trip_catalogue_nulls": _fill(TRIP_CATALOGUE_NULLS_SQL, trips=TYPED_TRIPS_SQL),
    "typed_routes": TYPED_ROUTES_SQL,
    "unprocessed_messages": _UNREAD,
}
