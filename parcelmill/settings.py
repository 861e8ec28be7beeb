"""User-facing configuration for a pipeline run."""

import re
from dataclasses import dataclass
from datetime import date

from parcelmill.functions.weights import WeightClasses
from parcelmill.products import PARCEL, Product, get_product
from parcelmill.sources.jdbc import Database
from parcelmill.sources.targets import Target


@dataclass(frozen=True)
class Settings:
    """Run parameters, validated before any work starts.

    Attributes:
        product: The product to price, or its name.
        reference_date: The first day of the month that all time windows are relative to.
        run_name: The name results are stored under. Reusing a name overwrites earlier results.
        output_dir: The output directory. Defaults to a new scratch directory.
        source: The warehouse to extract from. If unset, all sources are read from files.
        target: Where results are published. Defaults to a directory under ``output_dir``.
        resume: Whether to reuse work completed by a previous attempt of the same run.
        weight_classes: The weight classes of the price table.
        catalog_schema: The schema in which results are registered as catalog tables.
    """

    product: Product = PARCEL
    reference_date: date = date(2024, 5, 1)
    run_name: str = "adhoc"
    output_dir: str | None = None
    target: Target | None = None
    resume: bool = False
    weight_classes: WeightClasses = WeightClasses()
    source: Database | None = None
    catalog_schema: str = "default"

    def __post_init__(self) -> None:
        if isinstance(self.product, str):
            object.__setattr__(self, "product", get_product(self.product))
        if self.reference_date.day != 1:
            raise ValueError(
                f"Reference date {self.reference_date} is not the first of a month"
            )
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", self.run_name):
            raise ValueError(
                f"Run name {self.run_name!r} may hold only letters, digits and _"
            )


DEFAULT_SETTINGS = Settings()
