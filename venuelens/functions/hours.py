"""Opening-hours typing and the open-at rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.schemas import HOURS_JSON

# Day names by weekday index, Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# \z is the true end of the text; $ would also match before a final line feed.
_HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def day_index(name: Column) -> Column:
    """Weekday index (Monday = 0) of a day name; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(d) for d in DAY_NAMES]), name)
    return F.when(pos > 0, pos - 1).cast("long")


def valid_day(day_text: Column) -> Column:
    """Whether a period's day is a weekday index from 0 to 6, as a number or text."""
    return F.trim(day_text).rlike(r"^[0-6]\z")


def valid_time(hhmm: Column) -> Column:
    """Whether a text is a 24-hour 'HHMM' time."""
    return hhmm.rlike(_HHMM)


def typed_day(day_text: Column) -> Column:
    """Cast the period's day (a number or numeric text) to BIGINT, failing the
    job on anything outside 0 to 6."""
    return F.when(valid_day(day_text), F.trim(day_text).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("invalid weekday in opening hours: "), F.coalesce(day_text, F.lit("NULL"))))
    )


def typed_time(hhmm: Column) -> Column:
    """Turn 'HHMM' text into zero-padded 'HH:mm:ss', failing the job on text
    that is not a valid 24-hour time."""
    return F.when(
        valid_time(hhmm),
        F.concat(F.substring(hhmm, 1, 2), F.lit(":"), F.substring(hhmm, 3, 2), F.lit(":00")),
    ).otherwise(
        F.raise_error(F.concat(F.lit("invalid HHMM time in opening hours: "), F.coalesce(hhmm, F.lit("NULL"))))
    )


def overnight_flag(flag_text: Column) -> Column:
    """The period's is_overnight flag as given; NULL when absent or null."""
    f = F.lower(flag_text)
    return F.when(f == "true", F.lit(True)).when(f == "false", F.lit(False))


def opening_periods(business_hours: Column) -> Column:
    """The valid periods of an hours text as an array of ``(day, start, end,
    overnight)``, typed like the hours fact.  A period with a bad weekday or time
    covers no time and is left out."""
    opened = F.flatten(F.transform(F.from_json(business_hours, HOURS_JSON), lambda b: F.coalesce(b["open"], F.array())))
    fine = lambda p: F.coalesce(valid_day(p["day"]) & valid_time(p["start"]) & valid_time(p["end"]), F.lit(False))
    typed = lambda p: F.struct(
        typed_day(p["day"]).alias("day"), typed_time(p["start"]).alias("start"), typed_time(p["end"]).alias("end"), overnight_flag(p["is_overnight"]).alias("overnight")
    )
    return F.coalesce(F.transform(F.filter(opened, fine), typed), F.array())


def open_at(periods: Column, at_day, at_time) -> Column:
    """Whether any of :func:`opening_periods` covers a time, by the same-day rule."""
    return F.exists(periods, lambda p: F.coalesce(covers_same_day(p["day"], p["start"], p["end"], p["overnight"], at_day, at_time), F.lit(False)))


def day_name(day: Column) -> Column:
    """Day name of a weekday index 0 to 6."""
    return F.array(*[F.lit(d) for d in DAY_NAMES])[day.cast("int")]


def covers_same_day(day: Column, start: Column, end: Column, overnight: Column, at_day, at_time) -> Column:
    """The source's rule: only periods of ``at_day`` count; an overnight period
    covers ``t >= start or t <= end`` of its own day, any other period (NULL
    flag included) ``start <= t <= end``.  Both ends are inclusive."""
    at_day = at_day if isinstance(at_day, Column) else F.lit(at_day)
    at_time = at_time if isinstance(at_time, Column) else F.lit(at_time)
    wrap = (at_time >= start) | (at_time <= end)
    plain = (at_time >= start) & (at_time <= end)
    return (day == at_day) & F.when(F.coalesce(overnight, F.lit(False)), wrap).otherwise(plain)


def covers_spillover(day: Column, start: Column, end: Column, overnight: Column, at_day, at_time) -> Column:
    """Calendar rule: the after-midnight part of an overnight period belongs to
    the next day.  An overnight period on day d covers day d at ``t >= start``
    and day (d + 1) mod 7 at ``t <= end``; any other period covers its own
    day at ``start <= t <= end``."""
    at_day = at_day if isinstance(at_day, Column) else F.lit(at_day)
    at_time = at_time if isinstance(at_time, Column) else F.lit(at_time)
    is_over = F.coalesce(overnight, F.lit(False))
    before_midnight = (day == at_day) & (at_time >= start)
    after_midnight = (((day + 1) % 7) == at_day) & (at_time <= end)
    plain = (day == at_day) & (at_time >= start) & (at_time <= end)
    return F.when(is_over, before_midnight | after_midnight).otherwise(plain)


def minutes_of(hhmmss: Column) -> Column:
    """Minutes since midnight of an 'HH:mm:ss' string."""
    return F.substring(hhmmss, 1, 2).cast("int") * 60 + F.substring(hhmmss, 4, 2).cast("int")
