"""Column expressions used by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls Python per row.
"""

from quotebars.functions.prices import (
    nan_to_null,
    resolve_spread,
    resolve_tick_volume,
    spread_proxy,
    to_long_or_zero,
)
from quotebars.functions.time import (
    READABLE_TIME_PATTERN,
    floor_minute,
    format_time,
    from_epoch_ms,
    from_epoch_s,
    local_time_text,
    month_key,
    parse_utc,
    text_month,
)

__all__ = [
    "READABLE_TIME_PATTERN",
    "floor_minute",
    "format_time",
    "from_epoch_ms",
    "from_epoch_s",
    "local_time_text",
    "month_key",
    "nan_to_null",
    "parse_utc",
    "resolve_spread",
    "resolve_tick_volume",
    "spread_proxy",
    "text_month",
    "to_long_or_zero",
]
