"""Suppression list that keeps erased customers' PII out of all subsequent writes.

Erasing stored rows is not enough, because the data can be ingested again: the daily window delivers
each change twice, repairs load old runs, and rebuilds reread every feed. The IDs of erased
customers and their orders are therefore stored next to the tables, in `customers_erased` and
`orders_erased`. Loads, merges and streams apply this list before writing any files.

The list can be arbitrarily large, since it is only used in joins. While it is empty, query plans
are unchanged.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.schemas import struct_of
from cartload.session import cached
from cartload.sinks.table import Table

PII_TABLES = ("customers", "orders", "order_attributes", "transactions")

# Order columns that identify the customer. All address columns except countries are also PII.
PII_ORDER_COLUMNS = (
    "customer_id",
    "customer_email",
    "contact_email",
    "client_ip",
    "note",
    "cart_token",
    "landing_site",
    "referring_site",
)

# Tables support only one writer at a time, but a job's merges run concurrently.
_SUPPRESSION_LOCK = Lock()


class Suppression:
    """The erased customer and order IDs for the tables in `folder`. Falsy when empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self._people = Table(
            spark, f"{folder}/customers_erased", struct_of("customer_id STRING")
        )
        self._orders = Table(
            spark, f"{folder}/orders_erased", struct_of("order_id STRING")
        )

    @classmethod
    def beside(cls, spark: SparkSession, table_path: str) -> "Suppression":
        return cls(spark, table_path.rstrip("/").rpartition("/")[0] or ".")

    def __bool__(self) -> bool:
        return any(table.last_commit().writes for table in (self._people, self._orders))

    def add_customers(self, customers_df: DataFrame) -> None:
        """Add each `customer_id` as a string, skipping nulls, duplicates and existing IDs."""
        _append_new_ids(self._people, customers_df.selectExpr("string(customer_id)"))

    def add_orders(self, orders_df: DataFrame) -> None:
        """Add each `order_id` that has at least one row with a suppressed `customer_id`."""
        _append_new_ids(self._orders, self._placed(orders_df).select("order_id"))

    def applied(self, name: str, df: DataFrame) -> DataFrame:
        """Remove suppressed customers' PII from rows destined for the table `name`.

        Their `customers` rows and their orders' `order_attributes` rows are dropped. Their `orders`
        and `transactions` rows are kept, including duplicates, with the PII columns set to null.
        """
        if name not in PII_TABLES or not self:
            return df
        if name == "customers":
            return lookup(df, self._people.read(), ["customer_id"], "left_anti")
        if name == "order_attributes":
            return lookup(df, self._orders.read(), ["order_id"], "left_anti")
        erased_df = (
            self._orders.read().selectExpr("order_id", "true AS _erased").distinct()
        )
        redacted = {
            col: F.when(F.isnull("_erased"), F.col(col))
            for col in _get_pii_columns(name, df)
        }
        return (
            lookup(df, erased_df, ["order_id"], "left")
            .withColumns(redacted)
            .drop("_erased")
        )

    def exposed(self, name: str, df: DataFrame) -> DataFrame:
        """Return rows that still hold PII to erase. Old copies may contain unlisted orders."""
        if name == "customers":
            return lookup(df, self._people.read(), ["customer_id"], "left_semi")
        matched_df = lookup(df, self._orders.read(), ["order_id"], "left_semi")
        if name == "order_attributes":
            return matched_df
        if name == "orders":
            matched_df = matched_df.unionByName(self._placed(df))
        return matched_df.dropna(how="all", subset=_get_pii_columns(name, df))

    def _placed(self, orders_df: DataFrame) -> DataFrame:
        non_null_df = orders_df.dropna(subset=["order_id", "customer_id"])
        return lookup(non_null_df, self._people.read(), ["customer_id"], "left_semi")


def _append_new_ids(table: Table, ids_df: DataFrame) -> None:
    with _SUPPRESSION_LOCK:
        new_ids_df = (
            ids_df.dropna().distinct().join(table.read(), ids_df.columns, "left_anti")
        )
        with cached(new_ids_df) as cached_df:
            if cached_df.count():
                table.append(cached_df.hint("rebalance"))


def _get_pii_columns(name: str, df: DataFrame) -> list[str]:
    return (
        list(filter(_is_pii_column, df.columns)) if name == "orders" else ["card_last4"]
    )


def _is_pii_column(column: str) -> bool:
    is_address = (
        column.startswith(("billing_", "shipping_")) and "country" not in column
    )
    return is_address or column in PII_ORDER_COLUMNS
