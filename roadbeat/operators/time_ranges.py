"""The time ranges covered by a batch, expressed as a predicate for Parquet data skipping."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadbeat.functions.clock import DAY_S, period_index

# Beyond this many ranges, evaluating the predicate costs more than file skipping saves.
MAX_RANGES = 16


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive ranges of epoch seconds, in ascending order.

    A single min-to-max range is not enough: one bad timestamp or late-arriving row
    would extend it over the entire history.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "TimeRanges":
        """Build ranges from the daily min and max of `time_col`. Collects only one row per day to the driver."""
        daily_bounds = (
            df.groupBy(period_index(time_col, DAY_S))
            .agg(F.min(time_col), F.max(time_col))
            .collect()
        )
        return cls(tuple(sorted((start, end) for _, start, end in daily_bounds)))

    def widened(self, seconds: int) -> "TimeRanges":
        """Return a copy with each range padded by `seconds` at both ends."""
        return TimeRanges(
            tuple((start - seconds, end + seconds) for start, end in self.ranges)
        )

    def dates(self) -> list[datetime.date]:
        """Return the UTC dates that the ranges overlap."""
        days = {
            day
            for start, end in self.ranges
            for day in range(start // DAY_S, end // DAY_S + 1)
        }
        return [
            datetime.date(1970, 1, 1) + datetime.timedelta(days=day)
            for day in sorted(days)
        ]

    def hold(self, time_col: str) -> Column:
        """Return a predicate matching `time_col` in any range. Above `MAX_RANGES`, the narrowest gaps also match."""
        if not self.ranges:
            return lit(False)
        gaps = [
            (prev_end, next_start)
            for (_, prev_end), (next_start, _) in zip(self.ranges, self.ranges[1:])
            if prev_end < next_start
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        condition = col(time_col).between(self.ranges[0][0], self.ranges[-1][1])
        for prev_end, next_start in widest_gaps:
            condition &= (col(time_col) <= prev_end) | (col(time_col) >= next_start)
        return condition
