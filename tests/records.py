"""Synthetic record builders for tests with hand-computed expected results."""

from decimal import Decimal

from tests.support import run

MARCH_TIMESTAMP = "2024-03-01T00:00:00Z"
DAILY_RUN = [run(1, "incremental", "2024-03-02")]


def money(*amounts: str) -> tuple:
    return tuple(map(Decimal, amounts))


def order(order_id: int, **fields) -> dict:
    return {
        "id": order_id,
        "created_at": MARCH_TIMESTAMP,
        "updated_at": MARCH_TIMESTAMP,
        **fields,
    }


def exported(order_id: int, **fields) -> dict:
    timestamps = {"createdAt": MARCH_TIMESTAMP, "updatedAt": MARCH_TIMESTAMP}
    return {
        "id": f"gid://shop/Order/{order_id}",
        "number": order_id,
        **timestamps,
        **fields,
    }


def make_attribute_line(order_id: int, *entries: tuple, **values: str | None) -> dict:
    """Build an order's attribute export line. Pass duplicate keys as pairs in `entries`."""
    attributes = [
        {"key": key, "value": value} for key, value in (*entries, *values.items())
    ]
    return {
        "id": f"gid://shop/Order/{order_id}",
        "name": f"#{order_id}",
        "customAttributes": attributes,
    }
