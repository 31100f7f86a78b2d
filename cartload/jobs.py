"""Job discovery and lookup by name.

A batch job is a function `(spark, input_dir, ...)` that returns a DataFrame. Jobs that write
tables also take `output_dir`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cartload.sources.feeds import Feeds
from cartload.streaming import customers, orders, payments
from cartload.streaming.jobs import StreamJob, read_feed_stream

JOB_PACKAGES = (
    "cartload.plans",
    "cartload.audits",
    "cartload.reports",
    "cartload.models",
)

# Maps each streaming job to its source feeds.
STREAM_FEEDS = {
    orders.append_orders: ("paged_orders", "load_runs"),
    orders.new_refund_lines: ("paged_orders",),
    orders.hourly_sales: ("paged_orders",),
    orders.order_status_changes: ("paged_orders",),
    orders.reassemble_bulk_orders: ("bulk_orders",),
    customers.upsert_customers: ("paged_customers",),
    customers.campaign_orders: ("bulk_attributes",),
    payments.pair_orders_with_payments: ("paged_orders", "order_transactions"),
    payments.failed_payment_bursts: ("order_transactions", "paged_orders"),
}
STREAM_JOBS = {builder.__name__: builder for builder in STREAM_FEEDS}

Job = Callable[..., DataFrame]


def discover_batch_jobs() -> dict[str, Job]:
    """Return all batch jobs in `JOB_PACKAGES`, keyed by name and ordered by module."""
    modules = (
        import_module(f"{package}.{module.name}")
        for package in JOB_PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def build_stream_job(
    name: str, feeds: Feeds, output_dir: str, max_files_per_trigger: int | None = None
) -> StreamJob:
    """Build the named streaming job, reading from the directories of `feeds`."""
    builder = STREAM_JOBS[name]
    streams = (
        read_feed_stream(feeds.spark, feeds.path(feed), feed, max_files_per_trigger)
        for feed in STREAM_FEEDS[builder]
    )
    optional_kwargs = {"feeds": feeds, "settings": feeds.settings}
    kwargs = {
        key: value
        for key, value in optional_kwargs.items()
        if has_parameter(builder, key)
    }
    return builder(*streams, output_dir, **kwargs)


def has_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
    is_public = not func.__name__.startswith("_")
    return has_job_params and is_public and signature.return_annotation is DataFrame
