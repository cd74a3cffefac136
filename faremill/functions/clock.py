"""Calendar features for UTC values stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.spec import UTC_SHIFT_HOURS


def to_fixed_offset_time(utc_col: str) -> Column:
    """Convert UTC to the local time used by the models: a fixed offset with no daylight saving."""
    return F.expr(f"{utc_col} - INTERVAL {UTC_SHIFT_HOURS} HOURS")


def to_local_time(utc_col: str, timezone: str) -> Column:
    """Convert UTC to wall-clock time in the given time zone, applying its daylight-saving rules."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_col)


def calendar_columns(ts_col: str, hours_back: int = 0) -> dict[str, Column]:
    """Return the hour, AM/PM flag and weekday (Sunday is 0) at `hours_back` hours before a timestamp.

    The flag is 1 from noon onward and for null timestamps. Modular arithmetic on the hour of the week is much
    cheaper than shifting the timestamp.
    """
    hour = f"pmod(hour({ts_col}) - {hours_back}, 24)"
    hour_of_week = (
        f"pmod((dayofweek({ts_col}) - 1) * 24 + hour({ts_col}) - {hours_back}, 7 * 24)"
    )
    return {
        "hour": F.expr(hour),
        "am_pm": F.expr(f"IF({hour} < 12, 0, 1)"),
        "weekday": F.expr(f"int({hour_of_week} div 24)"),
    }


def epoch_seconds(ts_col: str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return F.expr(
        f"unix_date(date({ts_col})) * 86400L + hour({ts_col}) * 3600 + minute({ts_col}) * 60 + second({ts_col})"
    )


def epoch_micros(ts_col: str) -> Column:
    """Return microseconds since the Unix epoch, preserving timestamp ordering and ties exactly."""
    return F.expr(
        f"bigint(CAST({ts_col} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)) * 1000000)"
    )


def year_month(ts_col: str) -> Column:
    """Format a timestamp as 'yyyy-MM', which sorts chronologically."""
    return F.expr(f"substring_index(string(date({ts_col})), '-', 2)")
