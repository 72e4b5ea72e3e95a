"""The five data sets that the shop exports, and what their columns mean."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class ColumnKind(Enum):
    """How the text of a column is read."""

    ID = "id"
    NUMBER = "number"
    DATE = "date"
    TEXT = "text"
    ARRIVAL = "arrival"


@dataclass(frozen=True)
class Dataset:
    """An export's known columns, in their usual order. Exports may carry more, which pass through."""

    name: str
    columns: dict[str, ColumnKind]
    required: tuple[str, ...]

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        """The names of the columns of these kinds."""
        return [name for name, kind in self.columns.items() if kind in kinds]

    @property
    def clean_name(self) -> str:
        """The name under which the cleaned table is published."""
        return f"{self.name}_clean"

    @property
    def raw_schema(self) -> StructType:
        """The schema before cleaning: numbers and dates are still text, because they may be dirty."""
        typed = {ColumnKind.ID: LongType(), ColumnKind.ARRIVAL: TimestampNTZType()}
        return StructType(
            [
                StructField(name, typed.get(kind, StringType()))
                for name, kind in self.columns.items()
            ]
        )


CUSTOMERS = Dataset(
    "customers",
    {
        "customer_id": ColumnKind.ID,
        "email": ColumnKind.TEXT,
        "date_of_birth": ColumnKind.DATE,
        "registration_date": ColumnKind.DATE,
        "full_name": ColumnKind.TEXT,
        "phone": ColumnKind.TEXT,
        "city": ColumnKind.TEXT,
        "landed_at": ColumnKind.ARRIVAL,
    },
    required=("customer_id", "email", "date_of_birth", "registration_date"),
)

PRODUCTS = Dataset(
    "products",
    {
        "product_id": ColumnKind.ID,
        "product_name": ColumnKind.TEXT,
        "category": ColumnKind.TEXT,
        "price": ColumnKind.NUMBER,
        "description": ColumnKind.TEXT,
    },
    required=("product_id", "product_name", "category", "price"),
)

ORDERS = Dataset(
    "orders",
    {
        "order_id": ColumnKind.ID,
        "customer_id": ColumnKind.ID,
        "order_date": ColumnKind.DATE,
        "total_amount": ColumnKind.NUMBER,
        "order_status": ColumnKind.TEXT,
        "landed_at": ColumnKind.ARRIVAL,
    },
    required=("order_id", "customer_id", "order_date", "total_amount"),
)

ORDER_ITEMS = Dataset(
    "order_items",
    {
        "order_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "quantity": ColumnKind.NUMBER,
        "unit_price": ColumnKind.NUMBER,
        "landed_at": ColumnKind.ARRIVAL,
    },
    required=("order_id", "product_id", "quantity", "unit_price"),
)

REVIEWS = Dataset(
    "reviews",
    {
        "review_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "customer_id": ColumnKind.ID,
        "review_date": ColumnKind.DATE,
        "rating": ColumnKind.NUMBER,
        "review_text": ColumnKind.TEXT,
        "landed_at": ColumnKind.ARRIVAL,
    },
    required=("review_date", "rating"),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)
}
