"""Window functions and exact quantiles for groups that may be too large for one task.

Spark evaluates a window or an exact percentile for a whole group in one task, which `SmallGroups` relies on.
`LargeGroups` gives the same results by range-partitioning each group into slices, evaluating each slice locally
and carrying one summary value across each boundary. `apply_per_group` chooses between them by group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    percentile,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartlake.functions.money import exact_add, exact_sum
from cartlake.operators.joins import skew_safe_join
from cartlake.session import checkpoint, stage

# Maximum group size, in rows, to process in a single task.
MAX_GROUP_ROWS = 100_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed so that it can be evaluated per slice.

    `local` evaluates it over an ordered window. `summary` aggregates a slice, given the sort key of its rows.
    `carry` computes the value carried over from other slices, using the ordered summaries. `merge` combines
    the local value with the carry, which is null for a group contained in a single slice.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_count(weight: Column | str) -> WindowFunction:
    """Sum an integer weight up to and including the current row."""
    return WindowFunction(
        local=lambda window: F.sum(weight).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(weight),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        merge=lambda local, carry: local + zeroifnull(carry),
    )


def group_count(weight: Column | str) -> WindowFunction:
    """Sum an integer weight over the entire group."""
    return WindowFunction(
        local=lambda window: F.sum(weight).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(weight),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        merge=lambda local, carry: coalesce(carry, local),
    )


def running_exact_sum(amount_col: str) -> WindowFunction:
    """Compute the exact sum of `amount_col` up to and including the current row."""
    return WindowFunction(
        local=lambda window: exact_sum(amount_col, over=_cumulative_frame(window)),
        summary=lambda _: exact_sum(amount_col),
        carry=lambda summary, window: exact_sum(
            summary, over=_cumulative_frame(window, -1)
        ),
        merge=lambda local, carry: exact_add(local, zeroifnull(carry)),
    )


def last_non_null(value: Column) -> WindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        local=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        merge=coalesce,
    )


def lag_value(value: Column) -> WindowFunction:
    """Get the previous row's value. `value` must be non-null; wrap nullable columns in a struct."""
    return WindowFunction(
        local=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
        merge=coalesce,
    )


def lead_value(value: Column) -> WindowFunction:
    """Get the next row's value. `value` must be non-null; wrap nullable columns in a struct."""
    return WindowFunction(
        local=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


@dataclass(frozen=True)
class SmallGroups:
    """Evaluation strategy for groups known to fit in a single task."""

    keys: Sequence[str]

    def windows(
        self, rows: DataFrame, order_by: Sequence[str], **functions: WindowFunction
    ) -> DataFrame:
        """Add one column per function. `order_by` sorts ascending and must be unique within a group."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return rows.withColumns(
            {name: function.local(window) for name, function in functions.items()}
        )

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the group's exact median and `value_count` to each row."""
        window = Window.partitionBy(*self.keys)
        rows = rows.withColumns(
            {
                output_col: percentile(value_col, 0.5).over(window),
                "value_count": count(value_col).over(window),
            }
        )
        # An exact addition of zero removes the rounding error from averaging the two middle values.
        return rows.withColumn(output_col, exact_add(col(output_col), lit(0.0)))


@dataclass(frozen=True)
class LargeGroups:
    """Evaluation strategy for groups of any size.

    With no keys, the whole table is one group. By default Spark chooses the number of slices.
    """

    keys: Sequence[str]
    slices: int | None = None

    def windows(
        self, rows: DataFrame, order_by: Sequence[str], **functions: WindowFunction
    ) -> DataFrame:
        """Add one column per function. `order_by` sorts ascending and must be unique within a group."""
        partition_args = [self.slices] if self.slices else []
        partitioned = rows.repartitionByRange(*partition_args, *self.keys, *order_by)
        # Range boundaries are sampled, so checkpoint to give both passes below the same partitions.
        sliced = checkpoint(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
        local_results = SmallGroups([_SLICE_COLUMN, *self.keys]).windows(
            sliced, order_by, **functions
        )
        # Each boundary splits at most one group, so there are at most two carry rows per slice to broadcast.
        carries = broadcast(self._carries(sliced, order_by, functions))
        merged_cols = {
            name: function.merge(col(name), col("_carry")[name])
            for name, function in functions.items()
        }
        joined = local_results.select("*", self._place()).join(
            carries, "_place", "left"
        )
        return joined.withColumns(merged_cols).select(*rows.columns, *functions)

    def _place(self) -> Column:
        """Build a null-safe join key from the slice id and group keys."""
        return struct(_SLICE_COLUMN, *self.keys).alias("_place")

    def _carries(
        self,
        sliced: DataFrame,
        order_by: Sequence[str],
        functions: dict[str, WindowFunction],
    ) -> DataFrame:
        """Compute each function's per-slice carry value for groups that span multiple slices."""
        summaries = sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(
                function.summary(struct(*order_by)).alias(name)
                for name, function in functions.items()
            )
        )
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy(_SLICE_COLUMN)
        carry = struct(
            *(
                function.carry(name, ordered_window).alias(name)
                for name, function in functions.items()
            )
        )
        is_split = count("*").over(group_window) > 1
        return summaries.select(
            self._place(), carry.alias("_carry"), is_split.alias("_is_cut")
        ).filter("_is_cut")

    def quantiles(
        self, rows: DataFrame, value_col: str, **probabilities: float
    ) -> DataFrame:
        """Return `value_count` and exact, linearly interpolated quantiles, one row per group that has values."""
        histogram = (
            rows.dropna(subset=value_col)
            .groupBy(*self.keys, value_col)
            .agg(count("*").alias("_rows"))
        )
        ranked = self.windows(
            histogram,
            [value_col],
            _through=running_count("_rows"),
            _total=group_count("_rows"),
        )

        def get_value_at(index: Column) -> Column:
            return F.min(when(col("_through") > index, col(value_col)))

        def compute_quantile(probability: float) -> Column:
            position = (col("_total") - 1) * probability
            lower = get_value_at(floor(position))
            upper = get_value_at(ceil(position))
            weight = F.max(position - floor(position))
            return when(lower == upper, lower).otherwise(
                exact_add(lower * (1 - weight), upper * weight)
            )

        return ranked.groupBy(*self.keys).agg(
            F.max("_total").alias("value_count"),
            *(compute_quantile(p).alias(name) for name, p in probabilities.items()),
        )

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the group's exact median and `value_count` to each row."""
        medians = checkpoint(self.quantiles(rows, value_col, **{output_col: 0.5}))
        return skew_safe_join(rows.drop("value_count"), medians, self.keys)


Groups = SmallGroups | LargeGroups


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `transform` to small and large groups separately and union the results. Keys must not be null.

    Detecting large groups takes one scan of the key columns. If there are none, that is the only overhead.
    """
    large_keys = stage(
        rows.groupBy(*keys).count().filter(col("count") > max_group_rows).select(*keys)
    )
    if large_keys.isEmpty():
        return transform(rows, SmallGroups(keys))
    small_results = transform(
        skew_safe_join(rows, large_keys, keys, "left_anti"), SmallGroups(keys)
    )
    return small_results.unionByName(
        transform(
            skew_safe_join(rows, large_keys, keys, "left_semi"), LargeGroups(keys)
        )
    )
