"""Order versions from the bulk and paged formats, and the child rows of each version.

Versions are ordered by `updated_at`, then by run. Within a run, paged records take precedence over
bulk lines, and arrival order breaks remaining ties. `paged_seq` is null for bulk versions, which
both sorts them lower and identifies their child rows in joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.fields import extract_gid_id
from cartload.operators.joins import lookup
from cartload.operators.versions import latest
from cartload.settings import INCREMENTAL
from cartload.sources.feeds import Feeds
from cartload.sources.runs import read_runs
from cartload.tables import bulk_orders, paged_orders

ORDER_VERSION = ["updated_at", "batch_id", "paged_seq", "seq"]

_VERSION_JOIN_KEY = ["order_id", "batch_id", "paged_seq"]
_IS_SALE = "test IS NOT TRUE AND cancelled_at IS NULL"


def order_versions(feeds: Feeds, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the `orders` rows of all loads, with id, version and `columns` (default: all)."""
    selected_columns = None if columns is None else ["order_id", "updated_at", *columns]
    bulk = bulk_orders.orders(feeds.spread("bulk_orders"), selected_columns)
    paged = paged_orders.orders(_read_changed_orders(feeds), selected_columns)
    return _union_dialects(bulk, paged).filter("order_id IS NOT NULL")


def order_buyers(feeds: Feeds) -> DataFrame:
    """Return `order_id` and `customer_id` for every source order, including any never loaded."""
    columns = ["order_id", "customer_id"]
    bulk = bulk_orders.orders(feeds.spread("bulk_orders"), columns)
    paged = paged_orders.orders(feeds.read("paged_orders"), columns)
    return bulk.select(*columns).union(paged.select(*columns))


def current_sales(feeds: Feeds, *columns: str) -> DataFrame:
    """Return each order's current version with `columns`, excluding test and cancelled orders."""
    versions = order_versions(feeds, ["test", "cancelled_at", *columns])
    current = latest(versions, ["order_id"], ORDER_VERSION)
    return current.filter(_IS_SALE).drop("test", "cancelled_at")


def versions_with_known_refunds(feeds: Feeds) -> DataFrame:
    """Return the `order_versions` with complete refund data, including those with no refunds.

    Paged records embed their refunds. Bulk refunds come from a separate export that can fail
    independently, so a bulk version qualifies only if that export is intact and lists the order.
    """
    refund_lines = feeds.parsed("bulk_refunds", "id")
    exported_orders = (
        refund_lines.filter("__parentId IS NULL")
        .join(
            refund_lines.filter("malformed").select("batch_id").distinct(),
            "batch_id",
            "left_anti",
        )
        .selectExpr("batch_id", f"{extract_gid_id('id')} AS order_id", "true AS listed")
        .distinct()
    )
    versions = lookup(
        order_versions(feeds, columns=[]),
        exported_orders,
        ["batch_id", "order_id"],
        "left",
    )
    return versions.filter("listed OR paged_seq IS NOT NULL").drop("listed")


def current_sold_lines(
    feeds: Feeds, order_columns: Sequence[str], line_columns: Sequence[str]
) -> DataFrame:
    """Return current line items, deduplicated by id, excluding test and cancelled orders.

    Each version includes the full GIDs under which its order was exported, so a single join both
    resolves a bulk line item's parent and checks that the parent is the current version.
    """
    columns = ["order_id", "updated_at", "test", "cancelled_at", *order_columns]
    export = feeds.spread("bulk_orders")
    records = _read_changed_orders(feeds)
    versions = _union_dialects(
        bulk_orders.orders(export, columns, keep=["id"]),
        paged_orders.orders(records, columns),
    )
    payload = F.struct("batch_id", "paged_seq", *columns[2:])
    sales = (
        versions.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.max_by(payload, F.struct(*ORDER_VERSION)).alias("current"),
            F.expr(
                "collect_set(struct(batch_id, id)) FILTER (WHERE id IS NOT NULL) AS listings"
            ),
        )
        .select("order_id", "listings", "current.*")
        .filter(_IS_SALE)
    )
    key = ["order_id", "line_item_id"]
    bulk = bulk_orders.parse_line_items(export, [*key, *line_columns])
    lines = _join_version_children(
        sales, bulk, paged_orders.line_items(records, [*key, *line_columns])
    )
    has_parent = "array_contains(listings, struct(batch_id, __parentId AS id))"
    matched_lines = lines.filter(f"paged_seq IS NOT NULL OR {has_parent}").dropna(
        subset=key
    )
    projected_lines = matched_lines.select(
        *key, "position", *order_columns, *line_columns
    )
    return latest(projected_lines, key, ["position"]).drop("position")


def line_items_of(versions: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the line items of the given order versions, keeping the last occurrence per id."""
    key = ["order_id", "line_item_id"]
    bulk = bulk_orders.line_items(feeds.spread("bulk_orders"), repeat_with_order=False)
    paged = paged_orders.line_items(_read_changed_orders(feeds))
    return latest(
        _join_version_children(versions, bulk, paged).dropna(subset=key),
        key,
        ["position"],
    )


def discounts_of(versions: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the versions' discounts, keeping identical ones but dropping rows ingested twice."""
    bulk = bulk_orders.discounts(feeds.spread("bulk_orders"), repeat_with_order=False)
    paged = paged_orders.discounts(_read_changed_orders(feeds))
    return latest(
        _join_version_children(versions, bulk, paged), ["order_id", "position"], ["seq"]
    )


def refunds_of(versions: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the versions' refund lines; bulk versions use the refund export from the same run.

    Lines that share an id within a refund are deduplicated.
    """
    bulk = bulk_orders.refunds(feeds.spread("bulk_refunds"))
    lines = _join_version_children(
        versions, bulk, paged_orders.refunds(_read_changed_orders(feeds))
    )
    position_columns = ["refund_position", "position"]
    fallback_key = F.when(F.isnull("refund_line_item_id"), F.struct(*position_columns))
    key = ["order_id", "refund_id", "refund_line_item_id", "unnamed"]
    return latest(lines.withColumn("unnamed", fallback_key), key, position_columns)


def _read_changed_orders(feeds: Feeds) -> DataFrame:
    return paged_orders.filter_orders_for_runs(
        feeds.read("paged_orders"), read_runs(feeds, INCREMENTAL)
    )


def _union_dialects(bulk: DataFrame, paged: DataFrame) -> DataFrame:
    return bulk.unionByName(
        paged.withColumn("paged_seq", F.col("seq")), allowMissingColumns=True
    )


def _join_version_children(
    versions: DataFrame, bulk: DataFrame, paged: DataFrame
) -> DataFrame:
    children = _union_dialects(bulk.withColumn("position", F.col("seq")), paged)
    return lookup(children, versions.drop("updated_at", "seq"), _VERSION_JOIN_KEY)
