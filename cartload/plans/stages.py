"""Store load stages: the tables each feed builds, the run modes and the execution order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartload.functions.values import parse_timestamp
from cartload.settings import BACKFILL, INCREMENTAL, MODES
from cartload.sources.feeds import Feeds, parse_json_feed
from cartload.sources.runs import in_window
from cartload.tables import attributes, bulk_orders, paged_orders, products
from cartload.tables.catalog import discount_catalog
from cartload.tables.customers import customers
from cartload.tables.transactions import transactions


@dataclass(frozen=True)
class StageInput:
    """Input to a stage's builders: its feed's rows (`deliveries`) and the runs being loaded."""

    deliveries: DataFrame
    runs: DataFrame
    feeds: Feeds


Builder = Callable[[StageInput], DataFrame]


@dataclass(frozen=True)
class Stage:
    """A load stage that builds one or more tables from a feed.

    `rereads` marks a text feed that the stage's builders scan multiple times in total.
    `listing` names a second feed that determines which records are loaded from the first.
    """

    feed: str
    modes: tuple[str, ...]
    builders: Mapping[str, Builder]
    rereads: bool = False
    listing: str | None = None


def _full_export_builder(transform: Callable[[DataFrame], DataFrame]) -> Builder:
    return lambda given: transform(given.deliveries)


def _changed_orders_builder(transform: Callable[[DataFrame], DataFrame]) -> Builder:
    return lambda given: transform(
        paged_orders.filter_orders_for_runs(given.deliveries, given.runs)
    )


def _changed_products_builder(
    transform: Callable[[DataFrame], DataFrame], *fields: str
) -> Builder:
    def builder(given: StageInput) -> DataFrame:
        records_df = products.product_records(given.deliveries, *fields)
        return transform(in_window(records_df, given.runs, records_df["updated_at"]))

    return builder


def _build_customers(given: StageInput) -> DataFrame:
    return customers(
        in_window(given.deliveries, given.runs, parse_timestamp("updated_at"))
    )


def _build_transactions(given: StageInput) -> DataFrame:
    orders_df = paged_orders.filter_orders_for_runs(
        given.feeds.read("paged_orders"), given.runs
    )
    return transactions(given.deliveries, orders_df)


def _build_order_attributes(given: StageInput) -> DataFrame:
    parsed_df = parse_json_feed(given.deliveries, "bulk_attributes")
    changed_df = attributes.filter_recently_changed(parsed_df, given.runs)
    return attributes.order_attributes(
        changed_df, given.feeds.settings.attribute_layout
    )


STAGES = (
    Stage(
        "bulk_orders",
        (BACKFILL,),
        {
            "orders": _full_export_builder(bulk_orders.orders),
            "line_items": _full_export_builder(bulk_orders.line_items),
            "discounts": _full_export_builder(bulk_orders.discounts),
        },
        rereads=True,
    ),
    Stage(
        "bulk_refunds",
        (BACKFILL,),
        {"refunds": _full_export_builder(bulk_orders.refunds)},
        rereads=True,
    ),
    Stage(
        "paged_orders",
        (INCREMENTAL,),
        {
            table: _changed_orders_builder(transform)
            for table, transform in paged_orders.BUILDERS.items()
        },
    ),
    Stage("paged_customers", MODES, {"customers": _build_customers}),
    Stage(
        "product_pages",
        MODES,
        {
            "products": _changed_products_builder(
                products.products, *products.HEADER_FIELDS
            ),
            "variants": _changed_products_builder(products.variants, "variants"),
        },
        rereads=True,
    ),
    Stage(
        "order_transactions",
        MODES,
        {"transactions": _build_transactions},
        listing="paged_orders",
    ),
    Stage(
        "bulk_discounts",
        MODES,
        {"discount_catalog": _full_export_builder(discount_catalog)},
        rereads=True,
    ),
    Stage("bulk_attributes", MODES, {"order_attributes": _build_order_attributes}),
)
