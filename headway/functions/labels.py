"""Display expressions: colours, labels and delay grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.text import _col

# Names of the heat-map grades at scaled delays 0, 0.25, 0.5, 0.75 and 1.
DELAY_BANDS = ["Very Early", "Early", "On Time", "Late", "Very Late"]


def hex_color(text: Column | str) -> Column:
    """Six hex digits of a colour: trimmed, one leading ``#`` removed; else null."""
    t = F.regexp_replace(F.trim(_col(text)), r"^#", "")
    return F.when(t.rlike(r"^[0-9A-Fa-f]{6}$"), t)


def hex_to_rgb(text: Column | str) -> Column:
    """``371D4F`` gives ``[55, 29, 79]``; null when the colour is not six hex digits."""
    h = hex_color(text)
    parts = [F.conv(F.substring(h, i, 2), 16, 10).cast("int") for i in (1, 3, 5)]
    return F.when(h.isNotNull(), F.array(*parts))


def css_color(text: Column | str) -> Column:
    """``#`` followed by the colour text; null when the text is null or empty."""
    c = _col(text)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit("#"), c))


def agency_label(name: Column | str) -> Column:
    """``SunvaleTransit`` gives ``Sunvale Transit``."""
    return F.regexp_replace(_col(name), "([a-z])([A-Z])", "$1 $2")


def delay_label(mean: Column | str, std: Column | str) -> Column:
    """``12.30 ± 4.50``, or ``12.30`` when the deviation is null."""
    m, s = _col(mean), _col(std)
    return F.when(s.isNull(), F.format_string("%.2f", m)).otherwise(
        F.format_string("%.2f ± %.2f", m, s)
    )


def vehicle_label(route_short_name: Column | str, headsign: Column | str) -> Column:
    """``route: headsign`` as shown on a vehicle marker."""
    return F.concat(
        F.coalesce(_col(route_short_name), F.lit("")),
        F.lit(": "),
        F.coalesce(_col(headsign), F.lit("")),
    )


def delay_band(scaled: Column | str) -> Column:
    """Label of the nearest grade of a scaled delay in [0, 1]; halves go up."""
    idx = (F.floor(_col(scaled) * 4 + 0.5) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(b) for b in DELAY_BANDS]), idx)
