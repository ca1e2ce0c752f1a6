"""Window functions for skewed groups that may be too large for one task.

A standard window sends all rows of a key to one task, and a promoted link can account for a third of a topic. This
module samples the data to find large groups and range-partitions each into slices. The window runs within each
slice, and a small broadcast table supplies the state carried over from the other slices. Sampling only affects
the slice boundaries; the result is the same as with a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.session import SLICE_ROWS
from hearthline.sources.folders import materialize

_BOUNDARY_BITS = 12
_MAX_BOUNDARIES = 2**_BOUNDARY_BITS - 1
_SAMPLES_PER_SLICE = 16
_SLICE_COLUMNS = ("_slice", "_is_cut")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps.

    ``within`` evaluates it inside a slice, ``summary`` aggregates a slice given its sort key, ``across`` turns
    a group's summaries into each slice's carry, and ``merge`` combines the slice-local value with the carry,
    which is null for a group that was not split.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _adjacent_row(
    columns: Sequence[str], offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    def evaluate_within_slice(window: WindowSpec) -> Column:
        # Shift each column separately; shifting a single struct would make the window buffer each row's values twice.
        values = F.struct(
            *[offset_fn(name).over(window).alias(name) for name in columns]
        )
        return F.when(offset_fn(F.lit(True)).over(window), values)

    return SlicedWindowFunction(
        within=evaluate_within_slice,
        summary=lambda order: boundary_agg(F.struct(*columns), order),
        across=lambda summary, window: offset_fn(summary).over(window),
        merge=F.coalesce,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for a group's first row."""
    return _adjacent_row(columns, F.lag, F.max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, or null for a group's last row."""
    return _adjacent_row(columns, F.lead, F.min_by)


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda order: F.count("*"),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def group_size() -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda order: F.count("*"),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def max_before(column: str) -> SlicedWindowFunction:
    """Return the maximum value over all preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(column).over(_preceding_frame(window)),
        summary=lambda order: F.max(column),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        merge=F.greatest,
    )


def collect_adjacent(column: str, offset: int) -> SlicedWindowFunction:
    """Collect values in order from the next ``offset`` rows, or from the preceding rows if it is negative."""
    frame = (1, offset) if offset > 0 else (offset, -1)
    count = abs(offset)

    def take_nearest(values: Column) -> Column:
        return F.slice(
            values,
            (
                F.lit(1)
                if offset > 0
                else F.greatest(F.size(values) - count + 1, F.lit(1))
            ),
            count,
        )

    def merge(local: Column, carry: Column) -> Column:
        return F.coalesce(
            take_nearest(
                F.concat(local, carry) if offset > 0 else F.concat(carry, local)
            ),
            local,
        )

    return SlicedWindowFunction(
        within=lambda window: F.collect_list(column).over(window.rowsBetween(*frame)),
        summary=lambda order: take_nearest(
            F.sort_array(F.collect_list(F.struct(order, column)))[column]
        ),
        across=lambda summary, window: take_nearest(
            F.flatten(F.collect_list(summary).over(window.rowsBetween(*frame)))
        ),
        merge=merge,
    )


def _join_broadcast_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a broadcast table. The join is null-safe, so no filter is pushed below a shuffle both sides read."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), join_conditions, "left"
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class SlicedWindow:
    """Partitions by ``keys`` and sorts by ``order``. Neither may contain nulls, and scanned rows must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None
    copies_fill_a_slice: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copy_id: Sequence[str] = (),
    ) -> "SlicedWindow":
        """Choose boundaries that give about ``SLICE_ROWS`` rows per slice. ``copy_id`` distinguishes duplicate rows.

        Slices grow on very large tables, so at most 4,095 boundaries are broadcast. Sampling depends only on
        the ``order`` and ``copy_id`` columns, so it is pushed down to the scan, before any decoding.
        """
        slice_rows = SLICE_ROWS.get(df.sparkSession)
        step = min(slice_rows, _SAMPLES_PER_SLICE)
        sample_score = F.xxhash64(*order, *copy_id) / 2.0**64 + 0.5
        candidates = df.where(sample_score <= step / slice_rows).select(
            *keys, *order, *copy_id
        )
        sample = candidates.orderBy(sample_score).limit(_MAX_BOUNDARIES * step)
        sample_points = F.sort_array(F.collect_list(F.struct(*order)))
        split_points = F.filter(sample_points, lambda _, index: (index + 1) % step == 0)
        boundaries = materialize(
            sample.groupBy(*keys)
            .agg(split_points.alias("_cuts"))
            .where(F.size("_cuts") > 0)
        )
        if boundaries.isEmpty():
            return cls(keys, order, None)
        duplicate_boundaries = boundaries.where(
            F.array_distinct("_cuts") != F.col("_cuts")
        )
        return cls(
            keys,
            order,
            boundaries,
            copies_fill_a_slice=bool(copy_id) and not duplicate_boundaries.isEmpty(),
        )

    def _with_slice(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows to their group's boundaries and add ``_slice``, the count of earlier ones, by binary search."""
        slice_index = F.col("_slice")
        df = df.join(F.broadcast(self.cuts), list(self.keys), how).withColumn(
            "_slice", F.lit(0)
        )
        for bit in reversed(range(_BOUNDARY_BITS)):
            is_past_boundary = F.get("_cuts", slice_index + 2**bit - 1) < F.struct(
                *self.order
            )
            # The planner inlines these steps for a join on the slice, so minimize references to the previous step.
            df = df.withColumn(
                "_slice", slice_index + F.when(is_past_boundary, 2**bit).otherwise(0)
            )
        return df.drop("_cuts")

    def _deal_out(self, df: DataFrame) -> DataFrame:
        """Repartition so that each group, or each slice of a split group, is processed by one task."""
        if self.cuts is None:
            return df.repartition(*self.keys)
        partitioned = self._with_slice(df, "left").repartition(*self.keys, "_slice")
        # Windows and summaries reuse this shuffle, so flag the groups that need summaries only after it.
        return _join_broadcast_lookup(
            partitioned,
            self.cuts.select(*self.keys, F.lit(True).alias("_is_cut")),
            self.keys,
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with a shuffle and sort that later scans reuse. Add slice columns if there are boundaries.

        Boundaries cannot separate duplicates of a row, so if they would fill a slice they are removed beforehand.
        """
        partitioned = self._deal_out(df.distinct() if self.copies_fill_a_slice else df)
        sort_columns = [
            *self.keys,
            *(() if self.cuts is None else _SLICE_COLUMNS),
            *self.order,
        ]
        dedup_window = Window.partitionBy(
            *sort_columns, *df.drop(*sort_columns).columns
        ).orderBy(*self.order)
        is_duplicate = F.lag(F.lit(True), default=False).over(dedup_window)
        return (
            partitioned.withColumn("_is_repeat", is_duplicate)
            .where(~F.col("_is_repeat"))
            .drop("_is_repeat")
        )

    def scan(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. Accepts any rows with the key and order columns, such as a subset."""
        group_window = Window.partitionBy(*self.keys)
        window_columns = {
            name: fn.within(group_window.orderBy(*self.order))
            for name, fn in window_fns.items()
        }
        if self.cuts is None:
            return df.withColumns(window_columns)
        if "_slice" in df.columns:
            return self._scan_slices(df, window_fns)
        unsliced = df.join(
            F.broadcast(self.cuts), list(self.keys), "left_anti"
        ).withColumns(window_columns)
        sliced = materialize(self._with_slice(df, "inner")).withColumn(
            "_is_cut", F.lit(True)
        )
        return (
            self._scan_slices(sliced, window_fns)
            .select(*df.columns, *window_fns)
            .unionByName(unsliced)
        )

    def _scan_slices(
        self, sliced: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Evaluate the window functions per slice, then merge in the carry from the other slices of split groups."""
        group_window = Window.partitionBy(*self.keys)
        slice_keys = [*self.keys, "_slice"]
        summary_columns = [
            fn.summary(F.struct(*self.order)).alias(name)
            for name, fn in window_fns.items()
        ]
        summaries = sliced.where("_is_cut").groupBy(*slice_keys).agg(*summary_columns)
        carry_columns = [
            fn.across(F.col(name), group_window.orderBy("_slice")).alias(name)
            for name, fn in window_fns.items()
        ]
        carries = summaries.select(
            *slice_keys, F.struct(*carry_columns).alias("_carry")
        )
        slice_window = Window.partitionBy(*self.keys, *_SLICE_COLUMNS).orderBy(
            *self.order
        )
        local_results = sliced.withColumns(
            {name: fn.within(slice_window) for name, fn in window_fns.items()}
        )
        merged_columns = [
            fn.merge(F.col(name), F.col("_carry")[name]).alias(name)
            for name, fn in window_fns.items()
        ]
        return _join_broadcast_lookup(local_results, carries, slice_keys).select(
            *sliced.columns, *merged_columns
        )
