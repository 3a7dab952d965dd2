"""Range predicates on a micro-batch's timestamps or IDs, used for Parquet data skipping."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)
_MIN_SLOT_MICROSECONDS = timedelta(minutes=5) // _MICROSECOND
_MAX_SLOTS = 30_000
_MAX_RANGES = 128
# With this many gaps, even the widest skip little data, so extra per-row predicates cost more than they save.
_SCATTERED_FROM, _RANGES_IF_SCATTERED = 4000, 16


class Ranges(NamedTuple):
    """Sorted, inclusive ranges of IDs or of timestamps in epoch microseconds."""

    bounds: Sequence[tuple[int, int]]
    of_time: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ranges":
        """Build ranges that cover every non-null value in the column and exclude the widest gaps.

        Values are bucketed, and the bucket size grows until there are few enough to collect to the driver.
        """
        is_timestamp = dict(df.dtypes)[column] == "timestamp"
        value = F.unix_micros(column) if is_timestamp else F.col(column)
        for shift in range(
            _MIN_SLOT_MICROSECONDS.bit_length() if is_timestamp else 0, 64, 6
        ):
            buckets = (
                df.select(F.shiftright(value, shift))
                .dropna()
                .distinct()
                .take(_MAX_SLOTS + 1)
            )
            if len(buckets) <= _MAX_SLOTS:
                break
        buckets = sorted(bucket for (bucket,) in buckets)
        gaps = [
            (left, right)
            for left, right in zip(buckets, buckets[1:])
            if right - left > 1
        ]
        max_ranges = (
            _MAX_RANGES if len(gaps) < _SCATTERED_FROM else _RANGES_IF_SCATTERED
        )
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
        edges = (
            buckets[:1]
            + [edge for gap in sorted(widest_gaps) for edge in gap]
            + buckets[-1:]
        )
        return cls(
            [
                (low << shift, (high + 1 << shift) - 1)
                for low, high in zip(edges[::2], edges[1::2])
            ],
            is_timestamp,
        )

    def widened(
        self, back: timedelta = timedelta(), ahead: timedelta = timedelta()
    ) -> "Ranges":
        """Return the time ranges extended by `back` and `ahead`, merging any that overlap."""
        bounds: list[tuple[int, int]] = []
        for low, high in self.bounds:
            low = low - back // _MICROSECOND
            high = high + ahead // _MICROSECOND
            bounds.append(
                (bounds.pop()[0] if bounds and low <= bounds[-1][1] else low, high)
            )
        return self._replace(bounds=bounds)

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for rows whose interval from `start_col` to `end_col` overlaps any range."""
        literal_template = "timestamp_micros({})" if self.of_time else "{}L"

        def build_predicate(bounds: Sequence[tuple[int, int]]) -> str:
            if len(bounds) > 1:
                return f"({build_predicate(bounds[: len(bounds) // 2])} OR {build_predicate(bounds[len(bounds) // 2 :])})"
            low, high = map(literal_template.format, bounds[0])
            return f"({end_col} >= {low} AND {start_col} <= {high})"

        return F.expr(build_predicate(self.bounds)) if self.bounds else F.lit(False)
