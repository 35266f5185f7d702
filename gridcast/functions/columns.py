"""Scalar column functions of the forecast pipeline.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roughness length (m) and heights (m) of the log wind profile that takes the
# feeds' 10 m wind speed down to the 1 m height the grid reports.
WIND_ROUGHNESS_M = 0.03
WIND_FROM_HEIGHT_M = 10.0
WIND_TO_HEIGHT_M = 1.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_minutes(period) -> Column:
    """Length in minutes of an ISO-8601 period ``PT{n}M`` or ``PT{n}H``.

    Any other text (lower case, fractions, days, zero) gives NULL.
    """
    p = _c(period)
    n = F.regexp_extract(p, r"^PT([0-9]+)[MH]$", 1)
    unit = F.regexp_extract(p, r"^PT[0-9]+([MH])$", 1)
    num = F.when(n != "", n.try_cast("long"))
    minutes = F.when(unit == "H", num * 60).when(unit == "M", num)
    return F.when(minutes > 0, minutes)


def centre_time(period_end, period) -> Column:
    """Centre of an averaging period: its end minus half its length."""
    minutes = period_minutes(period)
    return F.timestamp_micros(F.unix_micros(_c(period_end)) - minutes * 30_000_000)


def hpa_to_pa(c) -> Column:
    return _c(c) * F.lit(100.0)


def wind_at_height(speed, from_m: float = WIND_FROM_HEIGHT_M,
                   to_m: float = WIND_TO_HEIGHT_M, z0: float = WIND_ROUGHNESS_M) -> Column:
    """Log wind profile: speed at ``to_m`` from speed at ``from_m``."""
    factor = math.log(to_m / z0) / math.log(from_m / z0)
    return _c(speed) * F.lit(factor)


def direction_x(deg) -> Column:
    """East component of a compass direction (sin)."""
    return F.sin(F.radians(_c(deg)))


def direction_y(deg) -> Column:
    """North component of a compass direction (cos)."""
    return F.cos(F.radians(_c(deg)))


def direction_deg(x, y) -> Column:
    """Compass direction of the vector (x east, y north), in [0, 360)."""
    return F.pmod(F.degrees(F.atan2(_c(x), _c(y))), F.lit(360.0))


def signed_azimuth(az) -> Column:
    """Azimuth in [-180, 180): values of 180 or more lose 360."""
    a = _c(az)
    return F.when(a < 180, a).otherwise(a - 360)


def angle_between(a, b) -> Column:
    """Smaller angle between two compass directions, in [0, 180]."""
    d = F.pmod(_c(a) - _c(b), F.lit(360.0))
    return F.least(d, F.lit(360.0) - d)


def offset_deg(lat1, lon1, lat2, lon2) -> Column:
    """Planar offset in degrees between two points."""
    dlat = _c(lat1) - _c(lat2)
    dlon = _c(lon1) - _c(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def instant_text(ts) -> Column:
    """UTC instant as ``yyyy-MM-ddTHH:mm:ss.ffffffZ``; NULL prints ``none``."""
    return F.coalesce(
        F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), F.lit("none")
    )


def signed_hours_text(hours) -> Column:
    """Signed hour count with at least one decimal: +9.5, -5.0, +0.0."""
    h = _c(hours).cast("double")
    return F.concat(F.when(h < 0, F.lit("-")).otherwise(F.lit("+")), F.abs(h).cast("string"))


def distance_text(km) -> Column:
    """Shortest decimal text of a distance that reads back exactly (12.0, 1212.345)."""
    return _c(km).cast("double").cast("string")


def local_wall_clock(ts, zone) -> Column:
    """UTC instant as a wall-clock time (TIMESTAMP_NTZ) in an IANA zone."""
    return F.from_utc_timestamp(_c(ts), _c(zone)).cast("timestamp_ntz")


def utc_from_wall_clock(local, zone) -> Column:
    """Wall-clock time in an IANA zone as a UTC instant."""
    return F.to_utc_timestamp(_c(local).cast("timestamp"), _c(zone))


def day_number(local_time, start_local) -> Column:
    """1-based day of ``local_time`` counted from the date of ``start_local``."""
    return (F.datediff(F.to_date(_c(local_time)), F.to_date(_c(start_local))) + 1).cast("int")


def clock_hhmm(local_time) -> Column:
    """Clock time as hour * 100 + minute."""
    t = _c(local_time)
    return (F.hour(t) * 100 + F.minute(t)).cast("int")


def run_stamp(ts) -> Column:
    """Issue time of a collector run: its start truncated to the minute."""
    return F.date_trunc("minute", _c(ts))


def version_stamp(ts) -> Column:
    """Version label of a published grid: the UTC instant to the microsecond."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def month_stamp(ts) -> Column:
    """Month folder of a published grid version."""
    return F.date_format(_c(ts), "yyyy-MM")
