"""Run parameters and session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc
MINUTE_MS = 60_000


def _utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive ``[start, end]`` range of UTC instants.

    Bars are kept when ``start <= time <= end``: an end date therefore keeps
    only that day's 00:00 bar.  Tick filters are widened to the last bar's
    whole minute so that the final bar is never starved of quotes.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _utc(self.start))
        object.__setattr__(self, "end", _utc(self.end))

    @classmethod
    def of(cls, start: datetime | str, end: datetime | str) -> "TimeRange":
        return cls(_utc(start), _utc(end))

    @property
    def start_ms(self) -> int:
        return int(self.start.timestamp() * 1000)

    @property
    def end_ms(self) -> int:
        return int(self.end.timestamp() * 1000)

    @property
    def start_s(self) -> int:
        return int(self.start.timestamp())

    @property
    def end_s(self) -> int:
        return int(self.end.timestamp())

    @property
    def first_minute_ms(self) -> int:
        """Start of the minute holding ``start``."""
        return self.start_ms - self.start_ms % MINUTE_MS

    @property
    def after_last_minute_ms(self) -> int:
        """First instant after the minute holding ``end`` (exclusive bound)."""
        return self.end_ms - self.end_ms % MINUTE_MS + MINUTE_MS

    def months(self) -> tuple[datetime, datetime]:
        """Whole calendar months ``[first day of start's month, first day after end's month)``."""
        first = self.start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        last = self.end.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        after = (last + timedelta(days=32)).replace(day=1)
        return first, after

    def months_ms(self) -> tuple[int, int]:
        first, after = self.months()
        return int(first.timestamp() * 1000), int(after.timestamp() * 1000)

    def month_keys(self) -> list[str]:
        first, after = self.months()
        keys, cur = [], first
        while cur < after:
            keys.append(cur.strftime("%Y-%m"))
            cur = (cur + timedelta(days=32)).replace(day=1)
        return keys


# The window the standard reports run over: the first quarter of 2024, with an
# inclusive end instant at 2024-03-31 00:00 UTC.
FIRST_QUARTER_2024 = TimeRange.of("2024-01-01 00:00:00", "2024-03-31 00:00:00")


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    ``date_format``, ``date_trunc`` and timestamp casts follow the session
    zone; every job here reasons in UTC instants, so the runners set it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def require_utc_session(spark: SparkSession) -> None:
    """Fail early when the session zone is not UTC.

    Spark binds the session zone into time expressions when a plan is built,
    so spread-bar text and minute keys built in another zone would be
    shifted.  The ``run_*`` runners set UTC themselves (:func:`utc_session`).
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(
            f"spark.sql.session.timeZone is {zone!r}; spread bars are built in UTC - "
            "set it to UTC (quotebars.config.utc_session) before building the plan"
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write stores, exports or "
                "streaming checkpoints need a shared folder visible to every executor"
            )
        # A single-machine session (tests, notebooks): every task runs on this
        # host, so a private temporary folder is visible to all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotebars-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/quotebars/{label}-{uuid.uuid4().hex[:12]}"
