"""Spark SQL expressions for clocks and calendar attributes. Timestamps are TIMESTAMP_NTZ values in UTC."""

from collections.abc import Callable

# A clock maps a message's timestamp to the timestamp that a job writes to its output rows.
Clock = Callable[[str], str]


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"


def wall_clock(_sent_at: str) -> str:
    """Use the processing time as the row timestamp."""
    return to_utc_ntz("now()")


def message_clock(sent_at: str) -> str:
    """Use the message's event time as the row timestamp, so that replays are deterministic."""
    return sent_at


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this is independent of the time zone."""
    return f"(cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def truncate_to_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute. Unlike ``date_trunc``, this is independent of the time zone."""
    return (
        f"({truncate_to_hour(timestamp)} + make_dt_interval(0, 0, minute({timestamp})))"
    )


def start_of_year(year: str) -> str:
    """Return 1 January of the year, which is the date assigned to yearly observations."""
    return f"make_date({year}, 1, 1)"


def calendar_attributes(date: str) -> dict[str, str]:
    """Build the attribute columns of the date dimension."""
    return {
        "year_no": f"year({date})",
        "month_no": f"month({date})",
        "day_no": f"day({date})",
        "quarter_no": f"quarter({date})",
        "month_name": f"date_format({date}, 'MMMM')",
    }
