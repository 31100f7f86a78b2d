"""Tests for parsing store settings and applying them to every job type. All data is synthetic."""

import json
from pathlib import Path

import pytest

from cartload.audits.attribution import context_fallback_audit
from cartload.audits.completeness import lookback_window_audit
from cartload.plans.loads import order_attributes_load, orders_incremental_load
from cartload.reports.marketing import first_to_last_touch_paths
from cartload.settings import (
    REPLACED_TABLES,
    SETTINGS_FILE,
    AttributeSource,
    Settings,
    parse_settings,
)
from tests.support import collect_sorted_rows, run, texts

CUSTOM_SETTINGS_TOML = r"""
lookback_hours = 72

[replaced_tables]
backfill = ["customers"]

[attribute_layout]
ctx = { key = "café's \\ context" }
ft_source = { context_path = "first.from" }
lt_source = { key = "shop_lt_source", context_path = "" }
"""


def test_parse_settings_overrides_only_specified_keys():
    assert parse_settings("") == Settings()
    settings = parse_settings(CUSTOM_SETTINGS_TOML)
    assert settings.replaced_tables == {**REPLACED_TABLES, "backfill": ["customers"]}
    assert settings.attribute_layout["ft_source"] == AttributeSource(
        "ft_source", "first.from"
    )
    assert settings.attribute_layout["ft_medium"] == AttributeSource(
        "ft_medium", "ft.medium"
    )


@pytest.mark.parametrize(
    "text",
    [
        "lookback_days = 2",
        "lookback_hours = 0",
        "lookback_hours = '48'",
        "ids_per_partition = 0",
        "ids_per_partition = true",
        "days_per_partition = 1.5",
        "replaced_tables.weekly = []",
        "replaced_tables.backfill = ['order']",
        "attribute_layout.visitor = { key = 'v' }",
        "attribute_layout.visitor_id = { path = 'v' }",
        "attribute_layout.visitor_id = { context_path = 'a b' }",
    ],
)
def test_parse_settings_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        parse_settings(text)


def test_loads_audits_and_reports_use_settings_file(spark, make_store):
    attributes = {
        "café's \\ context": json.dumps({"first": {"from": "Mail"}}),
        "shop_lt_source": "ads",
    }
    entries = [{"key": key, "value": value} for key, value in attributes.items()]
    store_dir = make_store(
        load_runs=[run(1, "incremental", "2024-03-04T00:00")],
        paged_orders=[{"id": 1, "updated_at": "2024-03-01T00:00:00Z"}],
        bulk_attributes=texts(
            1, {"id": "Order/1", "name": "#1", "customAttributes": entries}
        ),
    )
    assert orders_incremental_load(spark, store_dir).isEmpty()

    (Path(store_dir) / SETTINGS_FILE).write_text(CUSTOM_SETTINGS_TOML, encoding="utf-8")
    assert collect_sorted_rows(
        orders_incremental_load(spark, store_dir), "order_id"
    ) == [("1",)]
    assert collect_sorted_rows(lookback_window_audit(spark, store_dir), "kept") == [
        (1,)
    ]
    attributes_df = order_attributes_load(spark, store_dir)
    assert collect_sorted_rows(attributes_df, "ft_source", "lt_source") == [
        ("Mail", "ads")
    ]
    paths_df = first_to_last_touch_paths(spark, store_dir)
    assert collect_sorted_rows(paths_df, "first_source", "last_source") == [
        ("mail", "ads")
    ]
    audit_df = context_fallback_audit(spark, store_dir).filter("neither = 0")
    assert collect_sorted_rows(
        audit_df, "attribute", "ctx_state", "flat_only", "context_only"
    ) == [
        ("ft_source", "valid", 0, 1),
        ("lt_source", "valid", 1, 0),
    ]
