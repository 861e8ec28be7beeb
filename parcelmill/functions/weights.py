"""Weight class bucketing and the per-class count and share columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when, zeroifnull

from parcelmill.functions import ColumnOrName, as_column
from parcelmill.functions.numbers import safe_divide, row_sum


def bucket_number(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the 1-based bucket number of a value. Upper bounds are inclusive."""
    return row_sum((as_column(value) > edge).cast("int") for edge in edges) + 1


@dataclass(frozen=True)
class WeightClasses:
    """Weight buckets in kg: (0, edges[0]], (edges[0], edges[1]], ..., (edges[-1], inf)."""

    edges: tuple[float, ...] = (1, 2, 5, 10, 20)

    def __post_init__(self) -> None:
        if not self.edges or any(
            low >= high for low, high in pairwise((0, *self.edges))
        ):
            raise ValueError(
                f"Class edges must be positive and ascending, not {self.edges}"
            )

    @property
    def count_columns(self) -> list[str]:
        """Names of the per-class parcel count columns, in ascending weight order."""
        labels = [f"{edge:02g}".replace(".", "_") for edge in self.edges]
        return [f"gewicht_bis{label}kg" for label in labels] + [
            f"gewicht_ue{labels[-1]}kg"
        ]

    @property
    def share_columns(self) -> list[str]:
        """Names of the per-class parcel share columns."""
        return [f"anteil_{name}" for name in self.count_columns]

    def number(self, weight: ColumnOrName) -> Column:
        """Return the 1-based class number of a weight; null unless the weight is positive."""
        return when(as_column(weight) > 0, bucket_number(weight, self.edges))

    def histogram(self, weight: ColumnOrName) -> list[Column]:
        """Return aggregates for the total weight (``gewicht_sum``) and the per-class counts."""
        weight = as_column(weight)
        conditions = [
            (weight > low) & (weight <= high)
            for low, high in pairwise((0, *self.edges))
        ]
        conditions.append(weight > self.edges[-1])
        counts = [
            count_if(cond).alias(name)
            for cond, name in zip(conditions, self.count_columns)
        ]
        return [F.sum(weight).alias("gewicht_sum"), *counts]

    def parcels(self) -> Column:
        """Return the row-wise sum of the count columns, treating nulls as 0."""
        return row_sum(map(zeroifnull, self.count_columns))

    def shares(self) -> dict[str, Column]:
        """Compute the unrounded share columns from the count columns."""
        return {
            share_col: safe_divide(count_col, self.parcels())
            for share_col, count_col in zip(self.share_columns, self.count_columns)
        }
