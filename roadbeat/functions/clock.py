"""Date and time arithmetic on epoch seconds.

Local time is represented as a *local epoch*: UTC seconds shifted by the city's offset, so that reading
it as UTC gives the local wall-clock time. Plain arithmetic avoids depending on the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    dayofweek,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from roadbeat.functions import ColumnOrName, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Larger poll timestamps are assumed to be in milliseconds or corrupt.
MAX_EPOCH_S = 4_000_000_000

# An alert stays on the live map for this long after it was last seen.
LIVE_TTL_S = 300

# Weekday and time-of-day filter options for the hotspot map.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
ALL_DAY = "all day"
DAY_PART_LABELS = (
    "night (12am-6am)",
    "morning (6am-12pm)",
    "afternoon (12pm-6pm)",
    "evening (6pm-12am)",
)
HOUR_LABELS = tuple(
    f"{(hour + 11) % 12 + 1}{'am' if hour < 12 else 'pm'}" for hour in range(24)
)

_DAY_PART_HOURS = 24 // len(DAY_PART_LABELS)

# Maps each time-of-day label to its inclusive hour range.
TIMES_OF_DAY = {
    ALL_DAY: (0, 23),
    **{
        label: (part * _DAY_PART_HOURS, (part + 1) * _DAY_PART_HOURS - 1)
        for part, label in enumerate(DAY_PART_LABELS)
    },
    **{label: (hour, hour) for hour, label in enumerate(HOUR_LABELS)},
}


def period_index(epoch: ColumnOrName, width_s: int) -> Column:
    """Return the index of the `width_s`-second period containing `epoch`, counted from the Unix epoch."""
    return floor(as_column(epoch) / width_s)


def period_start(epoch: ColumnOrName, width_s: int) -> Column:
    """Round `epoch` down to a multiple of `width_s`."""
    return period_index(epoch, width_s) * width_s


def is_valid_poll_time(time_stamp: ColumnOrName) -> Column:
    """Check that a snapshot timestamp is in the valid range for epoch seconds. NaN is invalid."""
    return as_column(time_stamp).between(0, MAX_EPOCH_S)


def poll_epoch_seconds(time_stamp: ColumnOrName) -> Column:
    """Round a snapshot timestamp down to whole seconds, or return null if it is invalid."""
    return when(is_valid_poll_time(time_stamp), floor(time_stamp))


def local_standard_epoch(seen_at: ColumnOrName, utc_offset_s: ColumnOrName) -> Column:
    """Return the local epoch in standard time, which historical data uses year-round."""
    return as_column(seen_at) + as_column(utc_offset_s)


def wall_clock_epoch(seen_at: ColumnOrName, tz_name: ColumnOrName) -> Column:
    """Return the local epoch in an IANA time zone, accounting for daylight saving time."""
    return unix_seconds(
        from_utc_timestamp(timestamp_seconds(seen_at), as_column(tz_name))
    )


def epoch_to_date(epoch: ColumnOrName) -> Column:
    """Return the calendar date of `epoch`."""
    return date_from_unix_date(period_index(epoch, DAY_S).cast("int"))


def epoch_to_hour(epoch: ColumnOrName) -> Column:
    """Return the hour of `epoch`, from 0 to 23."""
    return pmod(period_index(epoch, HOUR_S), 24).cast("int")


def date_and_hour_columns(epoch: ColumnOrName) -> dict[str, Column]:
    """Derive the `date` and `hour` columns from `epoch`."""
    return {"date": epoch_to_date(epoch), "hour": epoch_to_hour(epoch)}


def format_hour(epoch: ColumnOrName, separator: str) -> Column:
    """Format `epoch` as 'YYYY-MM-DD<separator>HH'."""
    return concat(
        epoch_to_date(epoch).cast("string"),
        lit(separator),
        _pad_two_digits(epoch_to_hour(epoch)),
    )


def format_minute(epoch: ColumnOrName) -> Column:
    """Format `epoch` as 'YYYY-MM-DD HH:MM', truncating seconds."""
    minute = pmod(period_index(epoch, MINUTE_S), 60)
    return concat(format_hour(epoch, " "), lit(":"), _pad_two_digits(minute))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English name of a date's weekday."""
    return _literal_at(WEEKDAYS, dayofweek(date) - 1)


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def hour_label(hour: ColumnOrName) -> Column:
    """Return the 12-hour clock label, from '12am' for 0 to '11pm' for 23."""
    return _literal_at(HOUR_LABELS, as_column(hour))


def day_part_label(hour: ColumnOrName) -> Column:
    """Return the menu label of the six-hour period containing `hour`."""
    return _literal_at(DAY_PART_LABELS, (as_column(hour) / _DAY_PART_HOURS).cast("int"))


def day_part(hour: ColumnOrName) -> Column:
    """Map `hour` to 'night', 'morning', 'afternoon' or 'evening'."""
    return substring_index(day_part_label(hour), " ", 1)


def time_of_day_labels(hour: ColumnOrName) -> Column:
    """Return an array of the three time-of-day labels whose ranges include `hour`."""
    return array(lit(ALL_DAY), day_part_label(hour), hour_label(hour))


def hour_range_for_label(label: str) -> tuple[int, int]:
    """Return the inclusive hour range for a time-of-day label."""
    if label not in TIMES_OF_DAY:
        raise ValueError(
            f"unknown time of day {label!r}; choose from {', '.join(TIMES_OF_DAY)}"
        )
    return TIMES_OF_DAY[label]


def _literal_at(values: Sequence[str], index: Column) -> Column:
    return lit(list(values))[index]


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
