"""Seven-day reliability reports over the daily tables.

Every report is computed per *window key*: ``(agency, end_date)``.  A report for
one end date is the same plan with a single end date; the precomputed reports
for every reportable end date expand each daily row into the (at most seven)
windows it belongs to, so all end dates are computed in one pass with no
driver-side loop.  Per-window statistics (quartiles, the largest absolute
mean) are small aggregates joined back, never windows over a whole agency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import date_label, latest_report_date
from headway.functions.labels import agency_label, css_color, delay_band, delay_label

WINDOW_KEY = ["agency", "end_date"]
PERIOD_DAYS = 7


def in_window(daily: DataFrame, end_date, days: int = PERIOD_DAYS) -> DataFrame:
    """Daily rows dated ``end_date - (days-1)`` to ``end_date``, tagged with the end date."""
    e = F.lit(end_date).cast("date")
    return daily.filter(F.col("date").between(F.date_sub(e, days - 1), e)).withColumn("end_date", e)


def all_windows(daily: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Daily rows repeated once per end date whose window holds them.

    End dates run from each agency's least to its greatest date.  The per-agency
    bounds are one row per agency.
    """
    bounds = daily.groupBy("agency").agg(F.max("date").alias("_last"))
    d = daily.join(F.broadcast(bounds), "agency")
    ends = F.sequence(F.col("date"), F.least(F.date_add("date", days - 1), F.col("_last")))
    return d.withColumn("end_date", F.explode(ends)).drop("_last")


def period_means(windowed: DataFrame, key: str) -> DataFrame:
    """Per window and id: unweighted mean of daily means, summed trips."""
    return windowed.groupBy(*WINDOW_KEY, key).agg(
        F.avg("mean_delay").alias("mean_delay"),
        F.sum("total_trips").alias("total_trips"),
    )


def quartiles(period: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per window: count, q1, q3, IQR and the 1.5·IQR fences of the non-null means.

    Exact quantiles interpolate linearly at ``p·(n-1)``.  The approximate form
    uses Spark's Greenwald-Khanna sketch (fixed-size state per window).
    """
    v = period.filter(F.col("mean_delay").isNotNull())
    if exact:
        q = F.percentile("mean_delay", F.array(F.lit(0.25), F.lit(0.75)))
    else:
        q = F.percentile_approx("mean_delay", [0.25, 0.75], accuracy)
    g = v.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    g = g.select(*WINDOW_KEY, "n", F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("q3"))
    g = g.withColumn("iqr", F.col("q3") - F.col("q1"))
    return g.withColumn("lower", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "upper", F.col("q3") + 1.5 * F.col("iqr")
    )


def drop_outliers(period: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows whose mean lies within their window's fences, both inclusive."""
    f = fences.select(*WINDOW_KEY, "lower", "upper")
    return (
        period.join(f, WINDOW_KEY)
        .filter(F.col("mean_delay").between(F.col("lower"), F.col("upper")))
        .drop("lower", "upper")
    )


def scale_delays(kept: DataFrame) -> DataFrame:
    """``norm_delay = mean / max |mean|`` per window (0 when that is 0), scaled to [0, 1]."""
    m = kept.groupBy(*WINDOW_KEY).agg(F.max(F.abs("mean_delay")).alias("_maxabs"))
    out = kept.join(m, WINDOW_KEY)
    norm = F.when(F.col("_maxabs") == 0, F.lit(0.0)).otherwise(F.col("mean_delay") / F.col("_maxabs"))
    out = out.withColumn("norm_delay", norm).withColumn("scaled_delay", 0.5 + F.col("norm_delay") / 2)
    return out.withColumn("band", delay_band("scaled_delay")).drop("_maxabs")


def stop_report(stop_daily: DataFrame, stops: DataFrame, windowed: DataFrame | None = None) -> DataFrame:
    """Heat-map rows per window: period means, outliers removed, scaled, graded, placed."""
    period = period_means(windowed if windowed is not None else stop_daily, "stop_id")
    kept = drop_outliers(period, quartiles(period))
    scaled = scale_delays(kept)
    s = stops.select("agency", "stop_id", "stop_name", "stop_lat", "stop_lon")
    return scaled.join(s, ["agency", "stop_id"], "left").select(
        *WINDOW_KEY, "stop_id", "mean_delay", "total_trips", "norm_delay", "scaled_delay",
        "band", "stop_name", "stop_lat", "stop_lon",
    )


def extremes(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Per window, the ``k`` largest (``top``) and smallest (``bottom``) means, ranked.

    Ties go to the id ascending.  Spark turns ``row_number() <= k`` into a
    group limit applied before the shuffle, so only ``k`` rows per window and
    task move.
    """
    lists = []
    for name, order in (("top", F.col("mean_delay").desc()), ("bottom", F.col("mean_delay").asc())):
        w = Window.partitionBy(*WINDOW_KEY).orderBy(order, F.col(key).asc())
        ranked = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        lists.append(ranked.withColumn("list", F.lit(name)))
    return lists[0].unionByName(lists[1])


def route_report(route_daily_windowed: DataFrame, representative: DataFrame, k: int = 5) -> DataFrame:
    """Latest and earliest routes per window, with their representative trip."""
    period = period_means(route_daily_windowed, "route_id").filter(F.col("mean_delay").isNotNull())
    ext = extremes(period, "route_id", k)
    rep = representative.select(
        "agency", "route_id", "trip_id", "trip_headsign", "route_short_name",
        css_color("route_color").alias("route_color"), "path",
    )
    return ext.join(rep, ["agency", "route_id"], "left").select(
        *WINDOW_KEY, "list", F.col("rank").cast("int").alias("rank"), "route_id", "mean_delay",
        "total_trips", "trip_id", "trip_headsign", "route_short_name", "route_color", "path",
    )


def stop_extremes(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest and earliest stops of each window's heat map."""
    ext = extremes(report, "stop_id", k)
    return ext.select(
        *WINDOW_KEY, "list", F.col("rank").cast("int").alias("rank"), "stop_id", "mean_delay",
        "total_trips", "scaled_delay", "stop_name", "stop_lat", "stop_lon",
    )


def heat_points(report: DataFrame) -> DataFrame:
    """A placed stop's position weighted by its scaled delay."""
    return report.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        *WINDOW_KEY, "stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"),
        F.col("scaled_delay").alias("weight"),
    )


def agency_report(windowed: DataFrame) -> DataFrame:
    """An agency's daily rows of one window (``in_window``), newest first, with labels."""
    d = windowed
    w = Window.partitionBy("agency").orderBy(F.col("date").desc())
    return d.select(
        "agency", "date", F.row_number().over(w).alias("rank"),
        date_label("date").alias("date_label"), "total_trips", "mean_delay", "std_delay",
        delay_label("mean_delay", "std_delay").alias("delay_label"),
    )


def oldest_dates(agencies: DataFrame, agency_daily: DataFrame) -> DataFrame:
    """Earliest summary date per registered agency; null when it has none."""
    first = agency_daily.groupBy("agency").agg(F.min("date").alias("oldest_date"))
    return agencies.select("agency", "timezone").join(first, "agency", "left")


def date_range(agencies: DataFrame, agency_daily: DataFrame, as_of: int) -> DataFrame:
    """Per agency: display label, first date and newest reportable date at ``as_of``."""
    o = oldest_dates(agencies, agency_daily)
    return o.select(
        "agency", agency_label("agency").alias("label"), "oldest_date",
        latest_report_date(F.lit(as_of).cast("long"), F.col("timezone")).alias("latest_date"),
    )


# Reference statements (DuckDB) for the seven-day stop statistics over the
# daily stop table (``{daily}``), for the window ending at its newest date.
STOP_PERIOD_DELAY_SQL = r"""
SELECT agency, stop_id, avg(mean_delay) AS mean_delay, sum(total_trips) AS total_trips
FROM ({daily}) WHERE date BETWEEN (SELECT max(date) FROM ({daily})) - 6 AND (SELECT max(date) FROM ({daily}))
GROUP BY agency, stop_id
"""

STOP_DELAY_QUARTILES_SQL = r"""
SELECT agency, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (
  SELECT agency, count(*) AS n, quantile_cont(mean_delay, 0.25) AS q1, quantile_cont(mean_delay, 0.75) AS q3
  FROM ({period}) WHERE mean_delay IS NOT NULL GROUP BY agency)
"""

STOP_OUTLIERS_REMOVED_SQL = r"""
SELECT p.agency, p.stop_id, p.mean_delay, p.total_trips
FROM ({period}) p JOIN ({quartiles}) q ON q.agency = p.agency
WHERE p.mean_delay BETWEEN q.lower AND q.upper
"""

OLDEST_REPORT_DATE_SQL = r"""
SELECT a.agency, d.oldest_date
FROM agencies a LEFT JOIN (SELECT agency, min(date) AS oldest_date FROM ({agency_daily}) GROUP BY agency) d
  ON d.agency = a.agency
"""

ROUTE_PERIOD_DELAY_SQL = r"""
SELECT agency, route_id, avg(mean_delay) AS mean_delay, sum(total_trips) AS total_trips
FROM ({daily}) WHERE date BETWEEN (SELECT max(date) FROM ({daily})) - 6 AND (SELECT max(date) FROM ({daily}))
GROUP BY agency, route_id
"""

STOP_DELAY_REPORT_SQL = r"""
WITH kept AS ({kept}),
m AS (SELECT agency, max(abs(mean_delay)) AS mx FROM kept GROUP BY agency),
n AS (
  SELECT k.*, CASE WHEN m.mx = 0 THEN 0.0 ELSE k.mean_delay / m.mx END AS norm_delay
  FROM kept k JOIN m ON m.agency = k.agency),
s AS (SELECT *, 0.5 + norm_delay / 2 AS scaled_delay FROM n)
SELECT s.agency, s.stop_id, s.mean_delay, s.total_trips, s.norm_delay, s.scaled_delay,
       list_extract(['Very Early', 'Early', 'On Time', 'Late', 'Very Late'], CAST(floor(s.scaled_delay * 4 + 0.5) AS INTEGER) + 1) AS band,
       t.stop_name, t.stop_lat, t.stop_lon
FROM s LEFT JOIN ({stops}) t ON t.agency = s.agency AND t.stop_id = s.stop_id
"""

STOP_HEAT_POINTS_SQL = r"""
SELECT agency, stop_id, stop_lat AS lat, stop_lon AS lon, scaled_delay AS weight
FROM ({report}) WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
"""

EXTREME_STOPS_SQL = r"""
SELECT agency, list, CAST(rank AS INTEGER) AS rank, stop_id, mean_delay, total_trips, scaled_delay, stop_name, stop_lat, stop_lon
FROM (
  SELECT *, 'top' AS list, row_number() OVER (PARTITION BY agency ORDER BY mean_delay DESC, stop_id) AS rank FROM ({report})
  UNION ALL
  SELECT *, 'bottom' AS list, row_number() OVER (PARTITION BY agency ORDER BY mean_delay ASC, stop_id) AS rank FROM ({report})
) WHERE rank <= 5
"""

REPORT_DATE_RANGE_SQL = r"""
WITH l AS (
  SELECT a.agency, a.timezone,
         timezone(a.timezone, to_timestamp((SELECT CAST(epoch(max("timestamp")) AS BIGINT) FROM position_messages))) AS local_ts
  FROM agencies a)
SELECT l.agency, regexp_replace(l.agency, '([a-z])([A-Z])', '\1 \2', 'g') AS label, d.oldest_date,
       CAST(l.local_ts AS DATE) - CASE WHEN hour(l.local_ts) >= 3 THEN 1 ELSE 2 END AS latest_date
FROM l LEFT JOIN (SELECT agency, min(date) AS oldest_date FROM ({agency_daily}) GROUP BY agency) d ON d.agency = l.agency
"""
