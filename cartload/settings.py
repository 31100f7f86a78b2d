"""Per-store configuration: lookback window, write modes, partitioning and attribution keys.

Settings are read from `settings.toml` next to the store's feeds, so loads, audits, reports and
streams all share the same configuration. The file and all of its keys are optional:

    lookback_hours = 72
    abandoned_runs = [40]
    ids_per_partition = 5_000_000

    [replaced_tables]
    backfill = ["orders", "line_items", "discounts", "refunds", "transactions", "discount_catalog",
                "customers"]

    [attribute_layout]
    ctx = { key = "shop_context" }
    visitor_id = { key = "shop_visitor", context_path = "visitor.id" }
"""

import re
import tomllib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, fields
from typing import NamedTuple

from pyspark.sql import SparkSession

from cartload.files import HadoopFileSystem
from cartload.schemas import TABLES

SETTINGS_FILE = "settings.toml"

BACKFILL = "backfill"
INCREMENTAL = "incremental"
MODES = (BACKFILL, INCREMENTAL)

# Daily runs look back two days, so a single missed run causes no data loss.
LOOKBACK_HOURS = 48

# Ingestion reserves this many `seq` values per run. With 64 bits, that allows a `batch_id` of up
# to 92 million, so date-based IDs such as 20250131 fit.
MAX_DELIVERY_ROWS = 10**11

# Partition widths for the ID-range and date-range partitioned tables written by merges and streams.
IDS_PER_PARTITION = 100_000_000
DAYS_PER_PARTITION = 91

# The tables that a run overwrites in each mode. All other tables are appended to.
REPLACED_TABLES = {
    BACKFILL: (
        "orders",
        "line_items",
        "discounts",
        "refunds",
        "transactions",
        "discount_catalog",
    ),
    INCREMENTAL: ("discount_catalog",),
}

_FIELD_PATH = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)


class AttributeSource(NamedTuple):
    """The source of a column's value: an order attribute key and an optional context path."""

    key: str
    context_path: str | None = None


_SESSION_FIELDS = (
    "ctx_id",
    "ctx_version",
    "visitor_id",
    "session_key",
    "session_start",
)
_CAMPAIGN_FIELDS = ("source", "medium", "campaign", "content", "term", "id")

# Default storefront attribute keys by column. `ft` is first touch and `lt` is last touch. The
# attribute mapped to the `ctx` column holds the context.
ATTRIBUTE_LAYOUT = {
    "ctx": AttributeSource("ctx"),
    **{field: AttributeSource(field, field) for field in _SESSION_FIELDS},
    **{
        f"{touch}_{field}": AttributeSource(f"{touch}_{field}", f"{touch}.{field}")
        for touch in ("ft", "lt")
        for field in (*_CAMPAIGN_FIELDS, "ad_id")
    },
    "fbclid": AttributeSource("fbclid", "click.fbclid"),
    **{
        f"ga_{field}": AttributeSource(f"ga_{field}", f"ga.{field}")
        for field in ("cid", "sid", "sn")
    },
    "session_landing_page": AttributeSource(
        "session_landing_page", "session_landing_page"
    ),
    "session_referrer_host": AttributeSource(
        "session_referrer_host", "session_referrer_host"
    ),
    "edge_delivery_visitor_id": AttributeSource("edge_delivery_visitor_id"),
    "edge_delivery_session_id": AttributeSource("edge_delivery_session_id"),
    "edge_delivery_experiment_id": AttributeSource("edge_delivery_experiment_id"),
    **{
        f"app_utm_{field}": AttributeSource(f"_app_utm_{field}")
        for field in _CAMPAIGN_FIELDS
    },
}

AttributeLayout = Mapping[str, AttributeSource]


@dataclass(frozen=True)
class Settings:
    """Settings for one store, validated on construction so that a typo makes the job fail fast.

    `abandoned_runs` lists failed runs that will not be repaired, so loads stop retrying them.
    `max_delivery_rows` must not change once a run has been ingested. Partition widths may change:
    an existing table is then rewritten once, by the next job that modifies it.
    """

    lookback_hours: int = LOOKBACK_HOURS
    replaced_tables: Mapping[str, Collection[str]] = field(
        default_factory=REPLACED_TABLES.copy
    )
    attribute_layout: AttributeLayout = field(default_factory=ATTRIBUTE_LAYOUT.copy)
    abandoned_runs: Collection[int] = ()
    max_delivery_rows: int = MAX_DELIVERY_ROWS
    ids_per_partition: int = IDS_PER_PARTITION
    days_per_partition: int = DAYS_PER_PARTITION

    def __post_init__(self) -> None:
        for name in (setting.name for setting in fields(self) if setting.type is int):
            if type(value := getattr(self, name)) is not int or value <= 0:
                raise ValueError(f"{name} is not a positive whole number: {value!r}")
        if not all(isinstance(batch_id, int) for batch_id in self.abandoned_runs):
            raise ValueError(f"Not a list of batch ids: {self.abandoned_runs!r}")
        validate_known_names("modes", self.replaced_tables, MODES)
        for tables in self.replaced_tables.values():
            validate_known_names("tables", tables, TABLES)
        validate_known_names(
            "attribute columns", self.attribute_layout, ATTRIBUTE_LAYOUT
        )
        for _, path in self.attribute_layout.values():
            if path and not _FIELD_PATH.fullmatch(path):
                raise ValueError(f"Not a dotted path of plain names: {path!r}")

    def replacing_modes(self, table: str) -> list[str]:
        """Return the modes in which a run overwrites the table."""
        return [
            mode for mode, tables in self.replaced_tables.items() if table in tables
        ]


def read_settings(spark: SparkSession, folder: str) -> Settings:
    """Read the store's settings from the feed `folder`, using defaults if the file is missing."""
    fs = HadoopFileSystem(spark, folder)
    path = f"{folder}/{SETTINGS_FILE}"
    return parse_settings(fs.read_text(path) if fs.exists(path) else "")


def parse_settings(text: str) -> Settings:
    """Parse TOML text and apply it as overrides to the default settings."""
    overrides = tomllib.loads(text)
    validate_known_names(
        "settings", overrides, [setting.name for setting in fields(Settings)]
    )
    layout = dict(ATTRIBUTE_LAYOUT)
    for column, source_overrides in overrides.get("attribute_layout", {}).items():
        validate_known_names(
            "attribute fields", source_overrides, AttributeSource._fields
        )
        layout[column] = layout.get(column, AttributeSource(column))._replace(
            **source_overrides
        )
    replaced_tables = REPLACED_TABLES | overrides.get("replaced_tables", {})
    return Settings(
        **overrides | {"replaced_tables": replaced_tables, "attribute_layout": layout}
    )


def validate_known_names(
    kind: str, names: Iterable[str], known_names: Collection[str]
) -> None:
    if unknown_names := set(names) - set(known_names):
        raise ValueError(f"Unknown {kind}: {sorted(unknown_names)}")
