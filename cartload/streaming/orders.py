"""Streaming jobs for paginated order records and bulk order exports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.fields import extract_gid_id
from cartload.functions.times import SECONDS_PER_DAY, utc_hour, whole_seconds_between
from cartload.functions.values import (
    MONEY_TYPE,
    parse_money,
    sum_quantity,
    parse_timestamp,
    parse_integer,
)
from cartload.operators.timelines import build_validity_periods
from cartload.operators.versions import latest
from cartload.schemas import struct_of
from cartload.session import cached, run_in_parallel, materialized
from cartload.settings import INCREMENTAL, Settings
from cartload.sinks.keyed import KeyedTable
from cartload.sinks.partitions import (
    day_range_partition,
    run_id_range_partition,
    id_range_partition,
)
from cartload.sinks.table import Table
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds, parse_json_feed
from cartload.sources.runs import read_runs
from cartload.streaming.holding import buffer_until_run_recorded
from cartload.streaming.jobs import StreamJob, is_epoch_applied, filter_new_rows
from cartload.streaming.rollups import RunningTotals, replacing_facts, to_signed_deltas
from cartload.tables.bulk_orders import IS_DISCOUNT, IS_LINE_ITEM, IS_ORDER
from cartload.tables.current import RECORD_VERSION, is_sale, record_versions
from cartload.tables.paged_orders import BUILDERS, filter_orders_for_runs

_ROW_COUNT_COLUMNS = {
    "orders": "order_rows",
    "line_items": "line_item_rows",
    "discounts": "discount_rows",
    "refunds": "refund_rows",
}
_HOURLY_SALES_SCHEMA = (
    f"hour_start TIMESTAMP, source_name STRING, orders BIGINT, revenue {MONEY_TYPE}"
)


def append_orders(
    records: DataFrame, new_runs: DataFrame, output_dir: str, feeds: Feeds
) -> StreamJob:
    """Stream the incremental order load, appending each micro-batch to the four order tables.

    Records are buffered until their run is recorded in `feeds`. The job also consumes `new_runs`,
    so recording a run releases its records without waiting for another delivery. Duplicates in the
    input are preserved; a restart adds none.

    `output_dir` may be the warehouse used by the batch loads. Streaming and batch loads can then
    alternate in any order, with the same result as the batch loads alone.
    """
    warehouse = Warehouse(records.sparkSession, output_dir)
    buffer = Table(warehouse.spark, f"{output_dir}/orders_held", records.schema)
    run_signals = new_runs.selectExpr("true AS is_wake_up")

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(
            batch_df.filter("is_wake_up IS NULL").drop("is_wake_up")
        ) as incoming:
            runs = read_runs(feeds)
            ready = buffer_until_run_recorded(incoming, epoch_id, runs, buffer)
            changed_orders = filter_orders_for_runs(
                ready, runs.filter(F.col("run_mode") == INCREMENTAL)
            )
            if warehouse.erased:
                warehouse.erased.add_orders(BUILDERS["orders"](changed_orders))

            def append_to_table(table: str) -> None:
                warehouse.append_increment(
                    table, BUILDERS[table](changed_orders), epoch_id
                )

            run_in_parallel(warehouse.spark, append_to_table, BUILDERS)

    changes = records.unionByName(run_signals, allowMissingColumns=True)
    checkpoint = f"{output_dir}/orders_checkpoint"
    return StreamJob(
        changes, process_batch, lambda: count_rows_per_order(warehouse), checkpoint
    )


def count_rows_per_order(warehouse: Warehouse) -> DataFrame:
    """Return the latest `updated_at` and the row count in each order table, per run and order."""
    table_dfs = (
        warehouse.read(table).select(
            "batch_id",
            "order_id",
            F.col("updated_at") if table == "orders" else F.lit(None),
            F.lit(table).alias("table"),
        )
        for table in _ROW_COUNT_COLUMNS
    )
    counts = (
        F.count_if(F.col("table") == table).alias(name)
        for table, name in _ROW_COUNT_COLUMNS.items()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("batch_id", "order_id")
        .agg(F.max("updated_at").alias("updated_at"), *counts)
    )


def new_refund_lines(
    records: DataFrame, output_dir: str, settings: Settings = Settings()
) -> StreamJob:
    """Append each refund line once, although every later delivery of its order repeats it.

    Lines are deduplicated against the target table, so the stream is stateless. A micro-batch
    reads only the partitions containing its order IDs, and replaying it adds no rows.
    """
    lines = (
        records.select("id", F.explode("refunds").alias("refund"))
        .withColumn("line", F.explode("refund.refund_line_items"))
        .select(
            F.col("id").alias("order_id"),
            F.col("refund.id").alias("refund_id"),
            F.col("line.id").alias("refund_line_item_id"),
            parse_timestamp("refund.created_at").alias("created_at"),
            "line.quantity",
            parse_money("line.subtotal").alias("subtotal"),
        )
    )
    spark = records.sparkSession
    path = f"{output_dir}/refund_lines"
    table = KeyedTable(
        spark,
        path,
        lines.schema,
        lines.columns,
        id_range_partition("order_id", settings),
    )

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        with materialized(spark, batch_df.distinct()) as incoming:
            table.put(filter_new_rows(incoming, table.matching(incoming)))

    return StreamJob(lines, process_batch, table.read, f"{path}_checkpoint")


def hourly_sales(
    records: DataFrame, output_dir: str, settings: Settings = Settings()
) -> StreamJob:
    """Aggregate orders and revenue per hour and sales channel, adjusting for edits and cancellations."""
    versions = record_versions(
        records,
        "order_id",
        hour_start=utc_hour(parse_timestamp("created_at")),
        source_name="source_name",
        is_sale=is_sale(),
        amount=parse_money("current_total_price"),
    )
    spark = records.sparkSession
    path = f"{output_dir}/hourly_sales"
    order_partition = id_range_partition("order_id", settings)
    facts = KeyedTable(
        spark, f"{path}_facts", versions.schema, ["order_id"], order_partition
    )
    day_partition = day_range_partition(
        f"unix_seconds(hour_start) DIV {SECONDS_PER_DAY}", settings
    )
    totals = RunningTotals(
        spark,
        path,
        struct_of(_HOURLY_SALES_SCHEMA),
        ["hour_start", "source_name"],
        day_partition,
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with replacing_facts(spark, facts, batch_df, RECORD_VERSION) as changes:
            deltas = (
                to_signed_deltas(changes)
                .filter("is_sale AND hour_start IS NOT NULL")
                .selectExpr(
                    *totals.keys, "sign AS orders", "sign * nvl(amount, 0) AS revenue"
                )
            )
            totals.put_once(totals.after(deltas), epoch_id)

    return StreamJob(versions, process_batch, totals.read, f"{path}_checkpoint")


def order_status_changes(
    records: DataFrame, output_dir: str, settings: Settings = Settings()
) -> StreamJob:
    """Track each order's payment and fulfillment status changes, and the time spent in each status.

    A late-arriving version is inserted in event-time order and the later entries are recomputed.
    """
    statuses = ["financial_status", "fulfillment_status"]
    versions = record_versions(
        records, "order_id", **{status: status for status in statuses}
    )

    def build_change_log(df: DataFrame) -> DataFrame:
        return build_validity_periods(df, ["order_id"], "updated_at", statuses).select(
            "order_id",
            F.col("updated_at").alias("changed_at"),
            *statuses,
            *(
                F.col(f"previous.{status}").alias(f"previous_{status}")
                for status in statuses
            ),
            whole_seconds_between("previous.updated_at", "updated_at").alias(
                "seconds_in_previous"
            ),
        )

    spark = records.sparkSession
    path = f"{output_dir}/order_status_changes"
    keys = ["order_id", "updated_at"]
    order_partition = id_range_partition("order_id", settings)
    facts = KeyedTable(spark, f"{path}_facts", versions.schema, keys, order_partition)
    table = KeyedTable(
        spark,
        path,
        build_change_log(facts.read()).schema,
        ["order_id"],
        order_partition,
    )

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        with replacing_facts(spark, facts, batch_df, ["seq"]) as changes:
            existing = facts.matching(changes, on=["order_id"])
            table.put(
                build_change_log(
                    latest(
                        existing.unionByName(changes.drop("replaced")), keys, ["seq"]
                    )
                )
            )

    return StreamJob(
        versions.dropna(subset="updated_at"),
        process_batch,
        table.read,
        f"{path}_checkpoint",
    )


def reassemble_bulk_orders(
    export: DataFrame, output_dir: str, settings: Settings = Settings()
) -> StreamJob:
    """Maintain each exported order's name and child counts while the export is still arriving.

    Child lines are aggregated by parent ID immediately, and appear in the output once the order
    line arrives. Lines are deduplicated per delivery against a table, not in streaming state.
    """
    keys = ["batch_id", "order_gid"]
    count_columns = ["line_items", "discounts", "units"]
    lines = (
        parse_json_feed(export, "bulk_orders", "id", "name")
        .filter(f"({IS_ORDER}) OR ({IS_LINE_ITEM}) OR ({IS_DISCOUNT})")
        .select(
            "seq",
            "batch_id",
            F.expr("if(has_parent, __parentId, id) AS order_gid"),
            F.when(F.expr(IS_ORDER), F.struct("seq", "name")).alias("order_line"),
            F.expr(IS_LINE_ITEM).cast("long").alias("line_items"),
            F.expr(IS_DISCOUNT).cast("long").alias("discounts"),
            F.when(F.expr(IS_LINE_ITEM), parse_integer("quantity")).alias("units"),
        )
        .dropna(subset="order_gid")
    )
    spark = export.sparkSession
    path = f"{output_dir}/reassembled_orders"
    order_partition = run_id_range_partition(extract_gid_id("order_gid"), settings)
    table = KeyedTable(spark, path, lines.drop("seq").schema, keys, order_partition)
    line_keys = [*keys, "seq"]
    seen_lines = KeyedTable(
        spark,
        f"{path}_lines",
        lines.select(*line_keys).schema,
        line_keys,
        order_partition,
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with materialized(spark, batch_df.distinct()) as incoming:
            new_lines = incoming.join(
                seen_lines.matching(incoming), line_keys, "left_anti"
            )
            if not is_epoch_applied(table, epoch_id):
                combined = new_lines.drop("seq").unionByName(table.matching(incoming))
                sums = (sum_quantity(column).alias(column) for column in count_columns)
                merged = combined.groupBy(*keys).agg(
                    F.max("order_line").alias("order_line"), *sums
                )
                table.put(merged, progress={"epoch": epoch_id})
            seen_lines.put(new_lines)

    def read_orders() -> DataFrame:
        received_orders = table.read().dropna(subset="order_line")
        return received_orders.selectExpr(
            *keys, "order_line.name AS order_name", *count_columns
        )

    return StreamJob(lines, process_batch, read_orders, f"{path}_checkpoint")
