"""Change-time parsing, event time and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of changeDt: yyyy-MM-dd HH:mm:ss with two-digit fields.
CHANGE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_change_time(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a local date-time (TIMESTAMP_NTZ).

    Surrounding spaces are ignored.  The shape is checked first, so a 'T'
    separator, fractions and one-digit fields give null; the cast then
    refuses impossible values such as Feb 30, hour 24 or second 60 instead
    of adjusting them.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(CHANGE_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def local_to_instant(local: str | Column, source_tz: str = "UTC", session_tz: str | None = None) -> Column:
    """The instant at which clocks in ``source_tz`` showed the local time.

    A local time inside a forward clock jump moves later by the jump; a local
    time that occurs twice takes the earlier instant.  When the zone equals
    the session zone this is a plain cast, which keeps the plan cheap.
    """
    c = F.col(local) if isinstance(local, str) else local
    if session_tz is not None and source_tz == session_tz:
        return c.cast("timestamp")
    # Zone offsets are whole seconds, so the fraction survives any cast.
    fraction = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1000000)) / F.lit(1000000)
    seconds = (F.second(c) + fraction).cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit(source_tz))


def window_bounds(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` from a ``window()`` struct."""
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def utc_instant(moment) -> Column:
    """A Python date-time, read as UTC wall-clock time, as a TIMESTAMP literal.

    PySpark would read a naive ``datetime`` literal in the driver machine's
    local zone; going through its text keeps the value the same everywhere.
    """
    from pyspark.sql import SparkSession

    text = F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    session = SparkSession.getActiveSession()
    zone = session.conf.get("spark.sql.session.timeZone") if session is not None else None
    return local_to_instant(text, "UTC", zone)
