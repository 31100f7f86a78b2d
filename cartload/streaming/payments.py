"""Streaming jobs for payment responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.text import filled
from cartload.functions.times import SECONDS_PER_DAY
from cartload.functions.values import parse_money, parse_timestamp
from cartload.operators.joins import lookup, tiled_join
from cartload.operators.versions import latest
from cartload.schemas import struct_of
from cartload.session import materialized
from cartload.settings import Settings
from cartload.sinks.keyed import KeyedTable
from cartload.sinks.partitions import (
    MAX_PARTITIONS,
    run_id_range_partition,
    id_range_partition,
)
from cartload.sinks.table import Table
from cartload.streaming.jobs import StreamJob, append_idempotent, filter_new_rows
from cartload.tables.current import RECORD_VERSION, record_versions
from cartload.tables.transactions import IS_FAILURE, transaction_records

BURST_GAP_SECONDS = 600
MIN_BURST_FAILURES = 3

_FAILURE_WITH_IP_SCHEMA = (
    "order_id BIGINT, transaction_id BIGINT, failed_at TIMESTAMP, client_ip STRING"
)


def pair_orders_with_payments(
    records: DataFrame,
    responses: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
) -> StreamJob:
    """Join order records to the transactions fetched in the same run, appending each distinct pair.

    Either side may arrive first, with any delay. Both are buffered in a table because the state of
    a stream-stream join could never be evicted, and all rows of a skewed order would go to one
    task. A micro-batch reads only the partitions containing its own runs and orders.
    """
    join_keys = ["batch_id", "order_id"]
    orders = records.selectExpr(
        "batch_id", "id AS order_id", "struct(name AS order_name) AS listed"
    )
    payments = transaction_records(responses, "kind", "status", "amount").select(
        "batch_id",
        F.col("request_order_id").alias("order_id"),
        F.struct(
            "transaction_id", "kind", "status", parse_money("amount").alias("amount")
        ).alias("paid"),
    )
    combined = orders.unionByName(payments, allowMissingColumns=True)

    def join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
        order_df = left.select(*join_keys, "listed").dropna()
        payment_df = right.select(*join_keys, "paid").dropna()
        return tiled_join(order_df, payment_df, join_keys).select(
            *join_keys, "listed.*", "paid.*"
        )

    spark = records.sparkSession
    path = f"{output_dir}/order_payments"
    order_partition = run_id_range_partition("order_id", settings)
    buffer = KeyedTable(
        spark, f"{path}_sides", combined.schema, combined.columns, order_partition
    )
    pairs = Table(spark, path, join_sides(buffer.read(), buffer.read()).schema)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with (
            materialized(spark, batch_df.distinct()) as incoming,
            materialized(spark, buffer.matching(incoming, join_keys)) as existing,
            materialized(spark, filter_new_rows(incoming, existing)) as new,
        ):
            append_idempotent(
                pairs,
                join_sides(new, existing.union(new)).union(join_sides(existing, new)),
                epoch_id,
            )
            buffer.put(new)

    return StreamJob(combined, process_batch, pairs.read, f"{path}_checkpoint")


def failed_payment_bursts(
    responses: DataFrame,
    records: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
) -> StreamJob:
    """Detect bursts of failed payments from one IP address, an indicator of card testing.

    A failure's IP comes from its order's latest record, so the job consumes both feeds. A late
    failure can merge two bursts, and a new order version can reassign its failures to another IP.
    Only the IPs and time range affected by a micro-batch are recomputed. Bursts are partitioned
    by day range, and partitions before the micro-batch's earliest failure are pruned.
    """
    failures = (
        transaction_records(responses, "status", "created_at")
        .filter(IS_FAILURE)
        .select(
            F.col("request_order_id").alias("order_id"),
            "transaction_id",
            parse_timestamp("created_at").alias("failed_at"),
        )
        .dropna(subset="failed_at")
    )
    versions = record_versions(records, "order_id", client_ip=filled("browser_ip"))
    spark = responses.sparkSession
    path = f"{output_dir}/failed_payment_bursts"
    order_key = ["order_id"]
    order_partition = id_range_partition("order_id", settings)
    order_ips = KeyedTable(
        spark, f"{path}_addresses", versions.schema, order_key, order_partition
    )
    failure_schema = struct_of(_FAILURE_WITH_IP_SCHEMA)
    failure_log = KeyedTable(
        spark, f"{path}_failures", failure_schema, failures.columns, order_partition
    )
    partition_seconds = settings.days_per_partition * SECONDS_PER_DAY
    day_partition = f"floor(unix_seconds(ended_at) / {partition_seconds})"
    bursts = KeyedTable(
        spark,
        path,
        detect_bursts(failure_log.read()).schema,
        ["client_ip", "ended_at"],
        day_partition,
    )

    def get_changed_failures(incoming: DataFrame, current_ips: DataFrame) -> DataFrame:
        """Return failures that are not logged yet, or are logged under an outdated `former_ip`."""
        logged = failure_log.matching(incoming, order_key).selectExpr(
            *failure_log.keys, "struct(client_ip) AS entry"
        )
        return (
            logged.unionByName(
                incoming.dropna(subset="failed_at"), allowMissingColumns=True
            )
            .groupBy(*failure_log.keys)
            .agg(F.max("entry").alias("entry"))
            .transform(
                lookup, current_ips.select(*order_key, "client_ip"), order_key, "left"
            )
            .filter("entry IS NULL OR NOT entry.client_ip <=> client_ip")
            .selectExpr(*failure_log.columns, "entry.client_ip AS former_ip")
        )

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        with materialized(spark, batch_df) as incoming:
            ip_updates = incoming.filter("failed_at IS NULL").select(*order_ips.columns)
            current_ips = latest(
                order_ips.matching(incoming).union(ip_updates),
                order_key,
                RECORD_VERSION,
            )
            # Write the log after the bursts, so a replayed micro-batch recomputes them identically.
            with materialized(
                spark, get_changed_failures(incoming, current_ips)
            ) as changed_failures:
                _recompute_bursts(
                    bursts, failure_log, changed_failures, partition_seconds
                )
                failure_log.put(changed_failures)
            order_ips.put(current_ips)

    changes = failures.unionByName(versions, allowMissingColumns=True)
    return StreamJob(changes, process_batch, bursts.read, f"{path}_checkpoint")


def _recompute_bursts(
    bursts: KeyedTable,
    failure_log: KeyedTable,
    changes: DataFrame,
    partition_seconds: int,
) -> None:
    """Recompute the bursts that gain or lose a failure in `changes`.

    Affected bursts end at most one gap before the earliest changed failure. They start either where
    a stored burst starts, or with too few failures to have been stored, which bounds the lookback.
    No burst ends after the latest failure ever seen, so only partitions up to that time are read.
    Each partition spans `partition_seconds`.
    """
    failed_at_seconds = F.unix_seconds("failed_at")
    min_ts, max_ts = changes.agg(
        F.min(failed_at_seconds), F.max(failed_at_seconds)
    ).first()
    if min_ts is None:
        return
    stored_max_ts = bursts.last_commit().progress.get("last_failure")
    max_ts = max(
        max_ts,
        stored_max_ts
        or failure_log.read()
        .agg(F.coalesce(F.max(failed_at_seconds), F.lit(max_ts)))
        .first()[0],
    )
    partitions = range(
        (min_ts - BURST_GAP_SECONDS) // partition_seconds,
        max_ts // partition_seconds + 1,
    )[:MAX_PARTITIONS]
    affected_ips = (
        changes.selectExpr("stack(2, client_ip, former_ip) AS client_ip")
        .dropna()
        .distinct()
    )
    is_open = F.col("ended_at") >= F.timestamp_seconds(
        F.lit(min_ts - BURST_GAP_SECONDS)
    )
    stale_bursts = lookup(
        bursts.within(partitions).filter(is_open), affected_ips, ["client_ip"]
    )
    lookback_ts = F.lit(min_ts - MIN_BURST_FAILURES * BURST_GAP_SECONDS)
    (start_ts,) = stale_bursts.agg(
        F.least(F.min(F.unix_seconds("started_at")), lookback_ts)
    ).first()

    recent_failures = failure_log.read(
        F.col("failed_at") >= F.timestamp_seconds(F.lit(start_ts))
    )
    failures = lookup(
        recent_failures, changes, failure_log.keys, "left_anti"
    ).unionByName(changes.drop("former_ip"))
    recomputed = detect_bursts(lookup(failures, affected_ips, ["client_ip"])).filter(
        is_open
    )
    bursts.put(recomputed, cleared=stale_bursts, progress={"last_failure": max_ts})


def detect_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize failures by IP and return the sessions with at least `MIN_BURST_FAILURES`.

    A gap longer than `BURST_GAP_SECONDS` ends a session, which cannot happen within a time slot of
    that length. The window therefore runs over slots instead of individual failures, so even a
    heavily skewed IP contributes only one row per slot.
    """
    gap_micros = BURST_GAP_SECONDS * 1_000_000
    slot_keys = ["client_ip", "slot"]
    slotted = failures.withColumn(
        "slot", F.floor(F.unix_seconds("failed_at") / BURST_GAP_SECONDS)
    )
    failed_at_micros = F.unix_micros("failed_at")
    ip_window = Window.partitionBy("client_ip").orderBy("slot")
    burst_ids = (
        slotted.groupBy(*slot_keys)
        .agg(
            F.min(failed_at_micros).alias("first"),
            F.max(failed_at_micros).alias("last"),
        )
        .withColumn(
            "after_pause", F.col("first") - F.lag("last").over(ip_window) > gap_micros
        )
        .select(*slot_keys, F.count_if("after_pause").over(ip_window).alias("burst"))
    )
    return (
        lookup(slotted, burst_ids, slot_keys)
        .groupBy("client_ip", "burst")
        .agg(
            F.min("failed_at").alias("started_at"),
            F.max("failed_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("order_id").alias("orders"),
        )
        .filter(F.col("failures") >= MIN_BURST_FAILURES)
        .drop("burst")
    )
