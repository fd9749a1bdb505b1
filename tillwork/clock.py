"""The as-of time for job runs.

Ages, expiry and timestamps are all derived from a job's ``now`` or ``today`` argument, so a rerun or a backfill
can reproduce the original output. Without that argument, a job reads this clock once at startup.
"""

from datetime import UTC, date, datetime

_fixed_at: datetime | None = None


def now() -> datetime:
    """Return the current UTC time, or the fixed time if one is set."""
    return _fixed_at or datetime.now(UTC)


def today() -> date:
    """Return the UTC date of `now`."""
    return now().date()


def set_fixed_time(timestamp: datetime | None) -> None:
    """Freeze the process-wide clock at ``timestamp``, such as the time of an old extract. Pass None to unfreeze it."""
    global _fixed_at
    _fixed_at = timestamp and as_utc(timestamp)


def get_fixed_time() -> datetime | None:
    """Return the fixed time, or None if it is not set."""
    return _fixed_at


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of ``timestamp``, which jobs use as ``today``."""
    return as_utc(timestamp).date()
