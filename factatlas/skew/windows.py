"""Skew-aware window functions over groups of any size.

A plain window sends a whole group to one task. Here a hot group is first range-partitioned into
slices. The window runs within each slice, and a summary with one row per slice propagates sums,
min/max and lag/lead values across slice boundaries. The number of slices depends only on the
number of tasks, so the summary is small enough to broadcast at any data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factatlas.skew.hot_keys import HotKeys
from factatlas.sources.workspace import materialize

SLICE_COL = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """A builder for window columns. Start with ``of``, add columns, and finish with ``result``."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    sliced_rows: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Slice the hot groups of a scan or materialized table. Group columns must be non-null."""
        hot_keys = HotKeys.among(df, group_cols)
        if not hot_keys.splits:
            return cls(df, group_cols, order_by)
        hot_df, cold_df = hot_keys.separate(df)
        num_slices = sum(factors.left_parts for factors in hot_keys.splits.values())
        # The last range key splits long runs of ties. Materialize the slices because range
        # boundaries are sampled, and would differ between evaluations.
        sliced_df = materialize(
            hot_df.withColumn(SLICE_COL, F.spark_partition_id())
            .repartitionByRange(num_slices, *group_cols, *order_by, SLICE_COL)
            .withColumn(SLICE_COL, F.spark_partition_id())
        )
        return cls(
            sliced_df.unionByName(cold_df, allowMissingColumns=True),
            group_cols,
            order_by,
            sliced_df,
        )

    def _within_slice(self, backwards: bool = False) -> WindowSpec:
        partition_cols = (
            self.group if self.sliced_rows is None else [*self.group, SLICE_COL]
        )
        order_by = map(F.desc, self.order) if backwards else self.order
        return Window.partitionBy(*partition_cols).orderBy(*order_by)

    def _with_summary(
        self, df: DataFrame, agg_expr: Column, **derived_cols: Column
    ) -> DataFrame:
        """Join columns derived from each slice's ``_summary``. They are null for unsliced groups."""
        summaries = self.sliced_rows.groupBy(*self.group, SLICE_COL).agg(
            agg_expr.alias("_summary")
        )
        summaries = summaries.withColumns(derived_cols).drop("_summary")
        return df.join(F.broadcast(summaries), [*self.group, SLICE_COL], "left")

    def with_running_sum(self, value: Column, output_col: str, total: str) -> Self:
        """Add the running sum and the group ``total`` of ``value``, which must be non-null."""
        window = self._within_slice()
        start = Window.unboundedPreceding
        df = self.rows.withColumns(
            {
                output_col: F.sum(value).over(
                    window.rowsBetween(start, Window.currentRow)
                ),
                total: F.sum(value).over(
                    window.rowsBetween(start, Window.unboundedFollowing)
                ),
            }
        )
        if self.sliced_rows is not None:
            all_slices = Window.partitionBy(*self.group)
            prior_slices = all_slices.orderBy(SLICE_COL).rowsBetween(start, -1)
            sums = F.sum("_summary")
            df = (
                self._with_summary(
                    df,
                    F.sum(value),
                    _before=sums.over(prior_slices),
                    _total=sums.over(all_slices),
                )
                .withColumn(output_col, F.col(output_col) + F.zeroifnull("_before"))
                .withColumn(total, F.coalesce("_total", total))
                .drop("_before", "_total")
            )
        return replace(self, rows=df)

    def with_row_number(self, output_col: str, size: str) -> Self:
        """Add the 1-based row number within each group, and the group's ``size``."""
        return self.with_running_sum(F.lit(1), output_col, size)

    def _with_neighbor(self, value: Column, output_col: str, step: int) -> Self:
        df = self.rows.withColumn(
            output_col, F.lead(value, step).over(self._within_slice())
        )
        if self.sliced_rows is not None:
            boundary_value = (F.min_by if step > 0 else F.max_by)(
                value, F.struct(*self.order)
            )
            cross_slice_value = F.lead("_summary", step).over(
                Window.partitionBy(*self.group).orderBy(SLICE_COL)
            )
            df = (
                self._with_summary(df, boundary_value, _across=cross_slice_value)
                .withColumn(output_col, F.coalesce(output_col, "_across"))
                .drop("_across")
            )
        return replace(self, rows=df)

    def with_previous(self, value: Column, output_col: str) -> Self:
        """Add the previous row's value (lag). Requires non-null values and ascending order."""
        return self._with_neighbor(value, output_col, step=-1)

    def with_next(self, value: Column, output_col: str) -> Self:
        """Add the next row's value (lead). Requires non-null values and ascending order."""
        return self._with_neighbor(value, output_col, step=1)

    def _with_extreme(self, value: Column, output_col: str, backwards: bool) -> Self:
        # Reverse the sort to reach later rows: an unbounded following frame takes quadratic time.
        agg_fn, combine_fn = (F.min, F.least) if backwards else (F.max, F.greatest)
        frame_bounds = Window.unboundedPreceding, -1
        row_window = self._within_slice(backwards).rowsBetween(*frame_bounds)
        df = self.rows.withColumn(output_col, agg_fn(value).over(row_window))
        if self.sliced_rows is not None:
            slice_window = Window.partitionBy(*self.group).orderBy(
                F.desc(SLICE_COL) if backwards else SLICE_COL
            )
            cross_slice_value = agg_fn("_summary").over(
                slice_window.rowsBetween(*frame_bounds)
            )
            df = (
                self._with_summary(df, agg_fn(value), _across=cross_slice_value)
                .withColumn(output_col, combine_fn(output_col, "_across"))
                .drop("_across")
            )
        return replace(self, rows=df)

    def with_greatest_before(self, value: Column, output_col: str) -> Self:
        """Add the maximum non-null value over the group's preceding rows, or null."""
        return self._with_extreme(value, output_col, backwards=False)

    def with_least_after(self, value: Column, output_col: str) -> Self:
        """Add the minimum non-null value over following rows, or null. Requires ascending order."""
        return self._with_extreme(value, output_col, backwards=True)

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.rows.drop(SLICE_COL)
