"""SQL expressions for log timestamps as epoch milliseconds, independent of the session and system time zones."""

from __future__ import annotations

from playcut.functions.sql import literal

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inactivity timeout: a longer gap between a role's events starts a new play session.
SESSION_GAP_MS = 30 * MINUTE_MS


def epoch_millis(ts_text: str, time_zone: str = "UTC") -> str:
    """Parse a `yyyy-MM-dd HH:mm:ss` local time in `time_zone` to epoch milliseconds.

    Servers do log invalid timestamps such as February 30 or hour 24. These roll over into the next
    month or day. No built-in parser supports that, so they are computed from their components.
    """

    def extract_int(start: int, length: int = 2) -> str:
        return f"int(substring({ts_text}, {start}, {length}))"

    month_start = f"cast(add_months(make_date({extract_int(1, 4)}, 1, 1), {extract_int(6)} - 1) AS timestamp_ntz)"
    offset_in_month = f"make_dt_interval({extract_int(9)} - 1, {extract_int(12)}, {extract_int(15)}, {extract_int(18)})"
    local_ts = f"coalesce(try_cast({ts_text} AS timestamp_ntz), {month_start} + {offset_in_month})"
    local_ms = f"(bigint({local_ts} - TIMESTAMP_NTZ '1970-01-01') * {SECOND_MS})"
    return (
        local_ms
        if time_zone == "UTC"
        else _local_to_epoch_millis(local_ms, literal(time_zone))
    )


def utc_date(ts_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(int(floor(({ts_ms}) / {DAY_MS})))"


def period_start(ts_ms: str, length_ms: int) -> str:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    return f"({ts_ms} - pmod({ts_ms}, {length_ms:d}))"


def _local_to_epoch_millis(local_ms: str, zone: str) -> str:
    """Convert local time to epoch milliseconds, treating times in a DST gap or overlap as standard time.

    Spark already does this for gaps, but picks the earlier instant in an overlap. The offset in effect
    one day later gives the later instant, which is used if it converts back to the same local time.
    """

    def to_utc_millis(millis: str) -> str:
        return f"unix_millis(to_utc_timestamp(timestamp_millis({millis}), {zone}))"

    next_day_ms = to_utc_millis(f"{local_ms} + {DAY_MS}")
    later_ms = f"({next_day_ms} - {DAY_MS})"
    round_trip_ms = (
        f"unix_millis(from_utc_timestamp(timestamp_millis({later_ms}), {zone}))"
    )
    return f"if({round_trip_ms} = {local_ms}, {later_ms}, {to_utc_millis(local_ms)})"
