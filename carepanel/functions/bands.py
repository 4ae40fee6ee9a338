"""Binning of city sizes and doctor rates into labelled bands."""

import math
import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Labelled, right-inclusive bins. The first bin also includes its lower edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                "Bands need ascending edges and one label between each two"
            )

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the band containing ``value``, or null if it is out of range."""
        value = as_column(value)
        return F.when(
            value.between(self.edges[0], self.edges[-1]),
            self._search(value, 0, len(self.labels)),
        )

    def _search(self, value: Column, start: int, end: int) -> Column:
        if end - start == 1:
            return F.lit(self.labels[start])
        middle = (start + end) // 2
        lower = self._search(value, start, middle)
        upper = self._search(value, middle, end)
        return F.when(value <= self.edges[middle], lower).otherwise(upper)

    def indicators(self, label: ColumnOrName, prefix: str = "") -> dict[str, Column]:
        """One-hot encode ``label`` with a column per band, including unused bands. A null label gives all zeros."""
        label = as_column(label)
        return {
            prefix
            + re.sub(r"\W", "_", name.lower()): label.eqNullSafe(name).cast("int")
            for name in self.labels
        }


# Maps each city size label to its upper population bound.
_CITY_SIZES = {
    "0-10k": 10_000,
    "10-20k": 20_000,
    "20-30k": 30_000,
    "30-40k": 40_000,
    "40-50k": 50_000,
    "50-70k": 70_000,
    "70-100k": 100_000,
    "100-200k": 200_000,
    "200-300k": 300_000,
    "300-400k": 400_000,
    "400-500k": 500_000,
    "500-700k": 700_000,
    "700k-1M": 1_000_000,
    "1M-1.5M": 1_500_000,
}
CITY_SIZE_BANDS = Bands((0, *_CITY_SIZES.values()), tuple(_CITY_SIZES))


def make_fixed_width_bands(width: float, num_bands: int) -> Bands:
    """Build ``num_bands`` bands of equal ``width`` starting at zero, plus a final unbounded band."""
    edges = [i * width for i in range(num_bands + 1)]
    labels = [f"{low:.3f}-{high:.3f}" for low, high in pairwise(edges)]
    return Bands((*edges, math.inf), (*labels, f"{edges[-1]:g}+"))


RATE_BANDS = make_fixed_width_bands(0.01, 50)
