"""Window features for time series stored in long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column


class TimeSeries:
    """Window expressions partitioned by key and ordered by time. Offsets count rows, not calendar periods.

    A series has one row per time step, so its length is bounded by the date range regardless of table size. All
    features of one ``TimeSeries`` share a single shuffle.
    """

    def __init__(self, keys: Sequence[str], *order_by: str):
        self.keys = tuple(keys)
        self.order = order_by
        self.whole = Window.partitionBy(*keys)
        self.forward = self.whole.orderBy(*order_by)
        self.backward = self.whole.orderBy(*(F.desc(column) for column in order_by))

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self.forward)

    def lag(self, column: ColumnOrName, offset: int = 1) -> Column:
        return F.lag(column, offset).over(self.forward)

    def lead(self, column: ColumnOrName, offset: int = 1) -> Column:
        return F.lead(column, offset).over(self.forward)

    def change(self, column: ColumnOrName) -> Column:
        """Return the current value minus the previous value."""
        return as_column(column) - self.lag(column)

    def relative_change(self, column: ColumnOrName) -> Column:
        """Return the change as a fraction of the previous value, or null if the previous value is zero."""
        return F.try_divide(self.change(column), self.lag(column))

    def rolling_mean(
        self, column: ColumnOrName, window_size: int, past_only: bool = False
    ) -> Column:
        """Return the mean of the last ``window_size`` values, or null if any is missing.

        ``past_only`` shifts the window back one row to exclude the current row.
        """
        end = -1 if past_only else 0
        frame = self.forward.rowsBetween(end - window_size + 1, end)
        return F.when(
            F.count(column).over(frame) == window_size, F.avg(column).over(frame)
        )

    def last_known(self, column: ColumnOrName) -> Column:
        """Return the latest non-null value up to and including the current row."""
        return F.last(column, ignorenulls=True).over(
            self.forward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def next_known(self, column: ColumnOrName) -> Column:
        """Return the first non-null value after the current row."""
        return F.last(column, ignorenulls=True).over(
            self.backward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def filled(self, column: ColumnOrName) -> Column:
        """Forward-fill nulls, then backward-fill any that remain."""
        return F.coalesce(self.last_known(column), self.next_known(column))

    def of_last_row(self, column: ColumnOrName) -> Column:
        """Return an aggregate expression for the value in the last row of the series, even if it is null."""
        return F.max_by(column, F.struct(*self.order))

    def last_non_null(self, column: ColumnOrName) -> Column:
        """Return an aggregate expression for the last non-null value in the series."""
        return F.max_by(
            column, F.when(as_column(column).isNotNull(), F.struct(*self.order))
        )

    def latest_state(
        self,
        df: DataFrame,
        recent_cols: Sequence[str],
        max_values: int,
        **aggregates: Column,
    ) -> DataFrame:
        """Return one row per series with the given aggregates and, as ``recent_<column>``, the last ``max_values``
        non-null values of each column in ``recent_cols``, oldest first."""
        recency_window = self.backward.rowsBetween(Window.unboundedPreceding, 0)
        ranked_df = df.withColumns(
            {
                f"_age_{column}": F.count(column).over(recency_window)
                for column in recent_cols
            }
        )
        for column in recent_cols:
            age = F.col(f"_age_{column}")
            recent_values = F.collect_list(
                F.when(
                    F.col(column).isNotNull() & (age <= max_values),
                    F.struct(age, column),
                )
            )
            aggregates[f"recent_{column}"] = F.sort_array(recent_values, asc=False)[
                column
            ]
        return ranked_df.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
