"""Date-range bounds and the time formats of exports and generated names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# ISO 8601 in UTC with milliseconds, as written in every export.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Second-resolution stamp that names a new campaign's button.
BUTTON_STAMP = "yyyyMMdd_HHmmss"


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_bounds(start: dt.date | str | None, end: dt.date | str | None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """UTC instants for a closed day range: start 00:00:00.000 and end 23:59:59.999.

    The end stops at the last millisecond, so an event in the final 999 microseconds
    of the end day is outside the range.
    """
    s, e = _as_date(start), _as_date(end)
    lo = dt.datetime(s.year, s.month, s.day, tzinfo=UTC) if s else None
    hi = dt.datetime(e.year, e.month, e.day, 23, 59, 59, 999000, tzinfo=UTC) if e else None
    return lo, hi


def in_range(column: Column | str, start=None, end=None) -> Column | None:
    """Closed-range predicate on a timestamp column; ``None`` when both sides are open."""
    col = F.col(column) if isinstance(column, str) else column
    lo, hi = day_bounds(start, end)
    cond = None
    if lo is not None:
        cond = col >= F.lit(lo)
    if hi is not None:
        upper = col <= F.lit(hi)
        cond = upper if cond is None else cond & upper
    return cond


def iso_millis(column: Column | str) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ``; NULL stays NULL.

    Relies on the UTC session zone set by :func:`clicktrail.session.prepare`.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(col, ISO_MILLIS)


def file_stamp(moment: dt.datetime) -> str:
    """The ISO time of a run with ``:`` and ``.`` replaced by ``-``, for file names."""
    iso = moment.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}Z"
    return iso.replace(":", "-").replace(".", "-")
