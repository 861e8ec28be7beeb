"""Priced products and their identifiers in each source system."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Product:
    """Product master data. Use ``dataclasses.replace`` to apply site-specific codes.

    Attributes:
        name: Product name, also the ``produkt`` value in the cost drivers.
        procedure: Procedure code, characters 11 and 12 of the billing account number.
        cost_ids: The product's ``produkt_id`` values in the process costs.
        price_lists: Price lists the product can be sold on.
        materials: Material codes of its price conditions; ``""`` means no material.
        price_list_pattern: Unanchored regular expression. A condition whose price list matches
            belongs to the product regardless of its material.
    """

    name: str
    procedure: str
    cost_ids: tuple[int, ...]
    price_lists: tuple[str, ...]
    materials: tuple[str, ...] = ("", "M1", "M2")
    price_list_pattern: str | None = None


PARCEL = Product(
    "paket",
    procedure="01",
    cost_ids=(1,),
    price_lists=("L1", "IA"),
    price_list_pattern="[IBCDFL]",
)
GOODS_MAIL = Product(
    "warenpost", procedure="62", cost_ids=(34, 35), price_lists=("PA", "PB")
)

PRODUCTS = {product.name: product for product in (PARCEL, GOODS_MAIL)}
PROCEDURES = [product.procedure for product in PRODUCTS.values()]


def get_product(name: str) -> Product:
    """Look up a product by name (case-insensitive)."""
    if name.lower() not in PRODUCTS:
        raise ValueError(
            f"Unknown product {name!r}; expected one of {sorted(PRODUCTS)}"
        )
    return PRODUCTS[name.lower()]
