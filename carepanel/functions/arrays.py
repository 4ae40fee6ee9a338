"""Column expressions for small numeric arrays, such as a series' latest values or model coefficients."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.array_size(values)
    )


def array_tail(values: ColumnOrName, n: int) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.array_size(values) - n + 1, F.lit(1)), n)


def nth_from_end(values: ColumnOrName, n: int) -> Column:
    """Return the ``n``-th element from the end (1-based), or the first element if the array is shorter."""
    return F.get(values, F.greatest(F.array_size(values) - n, F.lit(0)))


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array less than ``value`` by binary search. Return 0 for a null value."""

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, offset + step - 1) < value, offset + step
        ).otherwise(offset)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), advance
    )
