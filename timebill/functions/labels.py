"""Display labels as column expressions: durations, states, statuses, dates and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # shown for a missing or zero value


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hours_minutes_text(total: Column) -> Column:
    """'<h>h <m>m', dropping '<m>m' when m = 0 and '<h>h ' when h = 0, for total > 0."""
    h = F.floor(total / F.lit(60)).cast("bigint")
    m = F.pmod(total, F.lit(60)).cast("bigint")
    return (F.when(h == 0, F.concat(m.cast("string"), F.lit("m")))
            .when(m == 0, F.concat(h.cast("string"), F.lit("h")))
            .otherwise(F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m"))))


def duration_label(minutes) -> Column:
    """Minutes as '45m', '2h' or '2h 5m'; null or 0 shows a dash. No days: 1500 is '25h'."""
    m = _col(minutes)
    return F.when(m.isNull() | (m == 0), F.lit(DASH)).otherwise(_hours_minutes_text(m))


def total_label(minutes) -> Column:
    """Like ``duration_label`` but a zero total shows '0m' (used for totals and entries)."""
    m = F.coalesce(_col(minutes), F.lit(0))
    return F.when(m == 0, F.lit("0m")).otherwise(_hours_minutes_text(m))


def entry_time_label(hours, minutes) -> Column:
    """An hours/minutes pair as '1h 15m', '2h', '45m', or '0m' when both are 0."""
    h, m = _col(hours), _col(minutes)
    return (F.when((h == 0) & (m == 0), F.lit("0m"))
            .when(h == 0, F.concat(m.cast("string"), F.lit("m")))
            .when(m == 0, F.concat(h.cast("string"), F.lit("h")))
            .otherwise(F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m"))))


def card_state_label(state) -> Column:
    """Tracker card state: 1 Queued, 2 In Progress, 3 Done, anything else Unknown."""
    s = _col(state)
    return (F.when(s == 1, F.lit("Queued")).when(s == 2, F.lit("In Progress"))
            .when(s == 3, F.lit("Done")).otherwise(F.lit("Unknown")))


def status_label(status) -> Column:
    """Invoice status for display: draft, sent, paid become Draft, Sent, Paid; others unchanged."""
    s = _col(status)
    return (F.when(s == "draft", F.lit("Draft")).when(s == "sent", F.lit("Sent"))
            .when(s == "paid", F.lit("Paid")).otherwise(s))


def date_label(value, missing: str | None = None) -> Column:
    """A date as dd.MM.yyyy; null gives ``missing``."""
    text = F.date_format(_col(value), "dd.MM.yyyy")
    return F.coalesce(text, F.lit(missing)) if missing is not None else text


def utc_date_label(value, missing: str | None = None) -> Column:
    """The UTC calendar day of a timestamp as dd.MM.yyyy, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(value).cast("timestamp_ntz"))
    text = F.date_format(wall, "dd.MM.yyyy")
    return F.coalesce(text, F.lit(missing)) if missing is not None else text


def title_fallback(title, fallback: str) -> Column:
    """The title, or ``fallback`` when it is null or empty."""
    return F.coalesce(F.nullif(_col(title), F.lit("")), F.lit(fallback))


def time_breakdown(source, tracked) -> Column:
    """Tracker and tracked parts of a total, e.g. 'Tracker: 2h 30m, Tracked: 1h 15m'."""
    return F.concat(F.lit("Tracker: "), duration_label(source), F.lit(", Tracked: "), duration_label(tracked))
