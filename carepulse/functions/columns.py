"""Column expressions shared by the reports: liveness, names, local time, ids and money."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carepulse import schema


def live(status: Column | str = "status") -> Column:
    """A visit is live unless its status is exactly 'cancelled' or 'no_show'."""
    status = F.col(status) if isinstance(status, str) else status
    return ~status.isin(*schema.NOT_LIVE_STATUSES)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, as stored (null if either part is null)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def uuid_key(c: Column | str) -> Column:
    """A UUID in canonical lower-case text, so that ids compare ignoring case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c)


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = _session_zone()
    ntz = ts.cast("timestamp_ntz")
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ntz
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)


def local_wall(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an instant in ``zone`` (a column of IANA zone names, or one name)."""
    zone = F.lit(zone) if isinstance(zone, str) and "/" in zone else (
        F.col(zone) if isinstance(zone, str) else zone
    )
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall(ts))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(local_wall(ts, zone))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wall(ts))


def instant_of_wall(wall: Column, zone: Column) -> Column:
    """The instant at which ``zone``'s clocks show the wall time ``wall`` (a ``timestamp_ntz``)."""
    utc = F.convert_timezone(zone, F.lit("UTC"), wall)
    zone_now = _session_zone()
    if zone_now not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        utc = F.convert_timezone(F.lit("UTC"), F.lit(zone_now), utc)
    return utc.cast("timestamp")


def weekday_sun0(d: Column) -> Column:
    """Weekday number with Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("short")


def minutes_after(ts: Column | str, minutes: Column | str) -> Column:
    """``ts`` plus a whole number of minutes (which may be zero or negative)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    return ts + F.make_dt_interval(mins=minutes.cast("int"))


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Quantity times unit price, exact."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)


def amount(c: Column) -> Column:
    """Cast a money expression to the report type ``decimal(20,2)``."""
    return c.cast(schema.AMOUNT)
