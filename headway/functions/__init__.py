"""Column expressions shared by the operators.  All run inside the JVM."""

from headway.functions.clock import (
    clock_label,
    clock_text,
    date_label,
    latest_report_date,
    local_date,
    local_time,
    nearest_delay,
    processing_date,
    service_seconds,
)
from headway.functions.geo import haversine_m, reverse_bearing
from headway.functions.labels import (
    agency_label,
    css_color,
    delay_band,
    delay_label,
    hex_color,
    hex_to_rgb,
    vehicle_label,
)
from headway.functions.text import decimal_number, is_integer_text

__all__ = [
    "agency_label",
    "clock_label",
    "clock_text",
    "css_color",
    "date_label",
    "decimal_number",
    "delay_band",
    "delay_label",
    "haversine_m",
    "hex_color",
    "hex_to_rgb",
    "is_integer_text",
    "latest_report_date",
    "local_date",
    "local_time",
    "nearest_delay",
    "processing_date",
    "reverse_bearing",
    "service_seconds",
    "vehicle_label",
]
