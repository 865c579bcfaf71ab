"""Time expressions: epoch conversions, text parsing, minute keys, formatting.

Every expression yields or reads ``TIMESTAMP`` instants; the text renderers
assume the session zone is UTC (see :func:`quotebars.config.utc_session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an instant: a date, 'T' or a space, a time with seconds and
# an optional fraction, and an optional zone ('Z' or +hh:mm / -hh:mm).
# Calendar validity (no 2024-02-30, no month 13) is checked by the cast.
READABLE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# Text form of a bar time in the product, e.g. 2024.01.31 23:59:00.
TIME_TEXT_FORMAT = "yyyy.MM.dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC instant, milliseconds kept."""
    return F.timestamp_millis(_col(c))


def from_epoch_s(c: Column | str, tz: str | None = None) -> Column:
    """Epoch seconds to an instant; with ``tz``, to that zone's wall-clock time.

    The zoned form returns ``TIMESTAMP_NTZ`` wall-clock values, which may
    repeat in a daylight-saving fall-back hour; keep the instant as the key.
    """
    ts = F.timestamp_seconds(_col(c))
    if tz is None:
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts.cast("timestamp_ntz"))


def parse_utc(c: Column | str) -> Column:
    """Text to a UTC instant, or NULL when the text does not read as one.

    Naive text means UTC, 'Z' means UTC and numeric offsets are converted.
    Rows where this is NULL but the text is not are the unreadable ones.
    """
    text = F.trim(_col(c))
    parsed = F.when(text.rlike(READABLE_TIME_PATTERN), F.try_to_timestamp(text)).cast("timestamp")
    # Fractions of a second are kept to the millisecond.
    return F.timestamp_millis(F.unix_millis(parsed))


def floor_minute(c: Column | str) -> Column:
    """Start of the UTC minute: the grouping and join key of bars and ticks."""
    return F.date_trunc("minute", _col(c))


def floor_minute_ms(c: Column | str) -> Column:
    """Start of the minute of an epoch-milliseconds value, still in milliseconds."""
    ms = _col(c)
    return ms - F.pmod(ms, F.lit(60_000))


def format_time(c: Column | str) -> Column:
    """Bar time as 'yyyy.MM.dd HH:mm:ss': seconds stay, fractions go."""
    return F.date_format(_col(c), TIME_TEXT_FORMAT)


def local_time_text(c: Column | str, tz: str) -> Column:
    """Wall-clock text of an instant in ``tz``, daylight saving applied."""
    return F.date_format(F.from_utc_timestamp(_col(c), tz), TIME_TEXT_FORMAT)


def month_key(c: Column | str) -> Column:
    """Calendar month text such as '2024-01': the partition key of monthly runs."""
    return F.date_format(_col(c), "yyyy-MM")


def text_month(c: Column | str) -> Column:
    """The same month key from a bar time in text ('yyyy.MM.dd HH:mm:ss')."""
    return F.translate(F.substring(_col(c), 1, 7), ".", "-")
