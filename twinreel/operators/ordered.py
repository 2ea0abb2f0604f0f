"""Window functions for skewed groups that may be too large for one task.

A standard window sorts each group in a single task. :class:`SlicedWindow` produces the same results by splitting each
group into contiguous slices of its sort order, such as hours or offset ranges. Slices are processed in parallel, then
combined by a second, small window over one or two rows per slice. :func:`apply_ordered_window` selects the strategy
for each group.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from twinreel.functions.clock import DAY, time_bucket
from twinreel.operators.lookup import lookup_join
from twinreel.operators.skew import apply_with_skew_handling
from twinreel.storage.workspace import staged

_SLICE_COLUMN = "order_slice"
_SEQUENCE_COLUMN = "sequence_no"
_SEQUENCE_SLICE_BITS = 16
_INDEX_BUCKETS = 4096
_CHANGE_BLOCK_BITS = 12


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by ``keys`` and sorted ascending on ``by``. Each ``with_*`` method adds column ``name``."""

    keys: Sequence[str]
    by: Sequence[Column | str]

    def with_previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for the first row in a group."""
        return self._with_neighbour(df, value, name, offset=1)

    def with_next(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for the last row in a group."""
        return self._with_neighbour(df, value, name, offset=-1)

    def with_max_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows in the group, or null if there are none."""
        return df.withColumn(
            name, F.max(value).over(_cumulative_frame(self._window(), -1))
        )

    def with_running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the group's running sum of ``value``, including the current row. ``value`` must not be null."""
        return df.withColumn(
            name, F.sum(value).over(_cumulative_frame(self._window(), 0))
        )

    def with_sum_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the sum of ``value`` over all preceding rows in the group, or 0 if there are none."""
        return df.withColumn(
            name,
            F.coalesce(
                F.sum(value).over(_cumulative_frame(self._window(), -1)), F.lit(0)
            ),
        )

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        return self.with_running_sum(df, F.lit(1), name)

    def prepared(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` if needed so that running maxima and sums don't recompute it."""
        return df

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.by)

    def _with_neighbour(
        self, df: DataFrame, value: Column, name: str, offset: int
    ) -> DataFrame:
        return df.withColumn(name, F.lag(value, offset).over(self._window()))


@dataclass(frozen=True)
class SlicedWindow(OrderedWindow):
    """A window that splits each group across tasks by ``slice``, which must be non-decreasing in the sort order."""

    slice: Column

    def prepared(self, df: DataFrame) -> DataFrame:
        return staged(df, "sliced")

    def with_max_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        slice_results = super().with_max_before(
            df.withColumn(_SLICE_COLUMN, self.slice), value, name
        )
        joined = self._join_carry(slice_results, self._carry(df, F.max, value))
        return joined.select(*df.columns, F.greatest(name, "carry").alias(name))

    def with_running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        return self._with_carried_sum(super().with_running_sum, df, value, name)

    def with_sum_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        return self._with_carried_sum(super().with_sum_before, df, value, name)

    def _with_carried_sum(
        self, sum_func: Callable, df: DataFrame, value: Column, name: str
    ) -> DataFrame:
        slice_results = sum_func(df.withColumn(_SLICE_COLUMN, self.slice), value, name)
        joined = self._join_carry(slice_results, self._carry(df, F.sum, value))
        return joined.select(
            *df.columns, (F.col(name) + F.coalesce("carry", F.lit(0))).alias(name)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.by)

    def _with_neighbour(
        self, df: DataFrame, value: Column, name: str, offset: int
    ) -> DataFrame:
        slice_window = self._window()
        flagged = df.withColumn(_SLICE_COLUMN, self.slice).withColumns(
            {
                name: F.lag(value, offset).over(slice_window),
                "looks_out": F.lag(F.lit(False), offset, True).over(slice_window),
                "seen_from_outside": F.lag(F.lit(False), -offset, True).over(
                    slice_window
                ),
                "place_in_slice": F.row_number().over(slice_window),
            }
        )
        group_window = Window.partitionBy(*self.keys).orderBy(
            _SLICE_COLUMN, "place_in_slice"
        )
        boundary_rows = flagged.filter(F.col("looks_out") | F.col("seen_from_outside"))
        boundary_rows = boundary_rows.withColumn(
            name, F.lag(value, offset).over(group_window)
        ).filter("looks_out")
        return (
            flagged.filter(~F.col("looks_out"))
            .unionByName(boundary_rows)
            .select(*df.columns, name)
        )

    def _carry(
        self, df: DataFrame, agg_func: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        """For each slice, aggregate ``value`` over all preceding slices in its group."""
        totals = df.groupBy(*self.keys, self.slice.alias(_SLICE_COLUMN)).agg(
            agg_func(value).alias("total")
        )
        preceding_slices = _cumulative_frame(
            Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN), -1
        )
        slice_key = [
            F.col(name).alias(f"carry_{name}") for name in (*self.keys, _SLICE_COLUMN)
        ]
        return totals.select(
            *slice_key, agg_func(F.col("total")).over(preceding_slices).alias("carry")
        )

    def _join_carry(self, df: DataFrame, carry: DataFrame) -> DataFrame:
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"carry_{name}"))
            for name in (*self.keys, _SLICE_COLUMN)
        ]
        return df.join(carry, reduce(operator.and_, join_conditions))


def apply_ordered_window(
    df: DataFrame,
    order: SlicedWindow,
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, order)``, using sliced windows for hot keys and single-shuffle windows for the rest."""
    unsliced_transform = partial(transform, order=OrderedWindow(order.keys, order.by))
    return apply_with_skew_handling(
        df, order.keys, unsliced_transform, partial(transform, order=order)
    )


def assign_sequence_numbers(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, SlicedWindow]:
    """Return ``df`` with a ``sequence_no`` that increases with the unique key ``order_by``, and a window sorted on it.

    Time-based slices would send a burst of rows to one task. These slices come from a range-partitioned sort, so each
    has at most 65,536 rows regardless of the data. Range boundaries are resampled on every run, so the result is
    staged to keep the numbering stable.
    """
    numbered = staged(
        df.orderBy(*order_by).withColumn(
            _SEQUENCE_COLUMN, F.monotonically_increasing_id()
        ),
        "sequence",
    )
    return numbered, SlicedWindow(
        [], [_SEQUENCE_COLUMN], F.shiftright(_SEQUENCE_COLUMN, _SEQUENCE_SLICE_BITS)
    )


def dense_index(ids: DataFrame, key: str, name: str) -> DataFrame:
    """Assign each distinct ``key`` a 1-based index in column ``name``, cast to 32 bits for MLlib's factorisation."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_INDEX_BUCKETS))
    numbered = SlicedWindow([], [bucket, key], bucket).with_row_number(
        ids.select(key).distinct(), name
    )
    return numbered.withColumn(name, F.col(name).cast("int"))


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    change_time: str,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Add a ``change`` struct to each event: the latest row of ``changes`` for its key at or before the event time.

    Events must have a non-null key and timestamp. Ties between changes are broken by their remaining columns, in
    column order. ``change`` is null for events before the key's first change.

    Only the changes are sorted. They are grouped into blocks of bounded size, each valid from its first change until
    the start of the next block. Events are scanned once and matched to a block with a lookup join, then a binary
    search within the block finds the change in effect.
    """
    change = F.struct(
        change_time,
        *[name for name in changes.columns if name not in (key, change_time)],
    )
    order = SlicedWindow(
        [key], ["change"], time_bucket(F.col(change_time), slice_seconds)
    )

    def number_changes(df: DataFrame, order: OrderedWindow) -> DataFrame:
        return order.with_row_number(
            order.with_next(df.distinct(), F.col(change_time), "until"), "place"
        )

    numbered = apply_ordered_window(
        changes.select(key, change_time, change.alias("change")), order, number_changes
    )
    blocks = numbered.groupBy(
        key, F.shiftright(F.col("place") - 1, _CHANGE_BLOCK_BITS).alias("block")
    ).agg(
        F.when(F.col("block") > 0, F.min(change_time)).alias("since"),
        F.max_by("until", "place").alias("until"),
        F.sort_array(F.collect_list("change")).alias("changes"),
    )

    event_ts = F.col(event_time)
    joined = lookup_join(
        events, staged(blocks.drop("block"), "change-blocks"), [key], "left"
    )
    joined = joined.filter(
        F.coalesce(
            (F.col("since") <= event_ts) & (event_ts < F.col("until")), F.lit(True)
        )
    )
    joined = joined.withColumn("n_before", F.lit(0))
    n_before = F.col("n_before")
    for step in (1 << bit for bit in range(_CHANGE_BLOCK_BITS, -1, -1)):
        is_at_or_before_event = (
            F.get("changes", n_before + (step - 1))[change_time] <= event_ts
        )
        joined = joined.withColumn(
            "n_before",
            F.when(is_at_or_before_event, n_before + step).otherwise(n_before),
        )
    # Wrap the result in a generator so Catalyst doesn't duplicate the binary search in downstream filters.
    return joined.select(
        *events.columns,
        F.explode(F.array(F.get("changes", n_before - 1))).alias("change"),
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
