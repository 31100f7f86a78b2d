"""Plain Python reference implementation of the store jobs that replays load runs sequentially.

The rows produced by each delivery come from the SQL definitions.
"""

import json
import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartload.settings import REPLACED_TABLES
from cartload.sources.schemas import FEED_SCHEMAS
from tests.support import select

_COMMON_STAGES = {
    "paged_customers": ["customers"],
    "product_pages": ["products", "variants"],
    "order_transactions": ["transactions"],
    "bulk_discounts": ["discount_catalog"],
    "bulk_attributes": ["order_attributes"],
}
_ORDER_TABLES = ["orders", "line_items", "discounts"]
STAGES = {
    "backfill": {
        "bulk_orders": _ORDER_TABLES,
        "bulk_refunds": ["refunds"],
        **_COMMON_STAGES,
    },
    "incremental": {"paged_orders": [*_ORDER_TABLES, "refunds"], **_COMMON_STAGES},
}


class Replay:
    """Replay an input folder's runs, including raw runs. Tables are lists of (batch ID, row ID)."""

    def __init__(self, folder: str, scratch_dir: Path):
        self.holes = _add_raw_runs(Path(folder), scratch_dir)
        runs = (
            pq.read_table(scratch_dir / "load_runs.parquet")
            .sort_by("batch_id")
            .to_pylist()
        )
        self.modes = {
            run["batch_id"]: run["run_mode"]
            for run in runs
            if run["run_mode"] in STAGES
        }
        self.malformed = set(
            select(scratch_dir, "feed_texts", "batch_id, feed", "WHERE malformed")
        )
        self._built = defaultdict(list)
        for table, feed, batch_id, row_id in select(scratch_dir, "built_row_ids", "*"):
            self._built[table, feed, batch_id].append((batch_id, row_id))
        self._versions = [
            (updated_at or datetime.min, batch_id, order_id)
            for definition in ("bulk_order_rows", "incremental_order_rows")
            for updated_at, batch_id, order_id in select(
                scratch_dir, definition, "updated_at, batch_id, order_id"
            )
            if order_id is not None
        ]

    def is_refused(self, batch_id: int) -> bool:
        return any(
            batch_id == unreadable_batch_id for unreadable_batch_id, _ in self.holes
        )

    def apply(
        self, batch_id: int, tables: dict[str, list], repaired: bool = False
    ) -> str:
        """Load one run into `tables` in place and return its status."""
        if self.is_refused(batch_id) and not repaired:
            return "refused"
        replaced_tables = REPLACED_TABLES[self.modes[batch_id]]
        for feed, table_names in STAGES[self.modes[batch_id]].items():
            if (batch_id, feed) in self.malformed and not repaired:
                return "failed"
            inputs = {
                (batch_id, feed),
                (batch_id, "paged_orders" if feed == "order_transactions" else feed),
            }
            is_complete = inputs.isdisjoint(self.malformed | self.holes)
            for name in table_names:
                rows = self._built[name, feed, batch_id]
                if name not in replaced_tables:
                    tables[name] = tables.get(name, []) + rows
                elif rows and is_complete:
                    tables[name] = rows
        return "complete"

    def current_orders(self, last_batch_id: int) -> list[tuple]:
        latest_batch_by_order = {
            order_id: batch_id
            for _, batch_id, order_id in sorted(self._versions)
            if batch_id in self.modes
            and batch_id <= last_batch_id
            and not self.is_refused(batch_id)
        }
        return [
            (batch_id, order_id) for order_id, batch_id in latest_batch_by_order.items()
        ]


def _add_raw_runs(source_dir: Path, target_dir: Path) -> set[tuple[int, str]]:
    """Copy the feeds, appending raw runs. Return the (batch ID, feed) of each unparseable file."""
    new_rows_by_feed = defaultdict(list)
    unreadable_deliveries = set()
    new_rows_by_feed["load_runs"] = pq.read_table(
        source_dir / "raw_runs.parquet"
    ).to_pylist()
    files = {
        row["file_id"]: row
        for row in pq.read_table(source_dir / "raw_files.parquet").to_pylist()
    }
    for _, file in sorted(files.items()):
        try:
            rows = _parse_raw_file(**file) if file["content"] else []
        except ValueError:
            unreadable_deliveries.add((file["batch_id"], file["feed"]))
            continue
        for row in rows:
            feed_rows = new_rows_by_feed[file["feed"]]
            feed_rows.append(
                {**row, "batch_id": file["batch_id"], "seq": 10**12 + len(feed_rows)}
            )
    for feed in FEED_SCHEMAS:
        source_table = pq.read_table(source_dir / f"{feed}.parquet")
        rows = [
            _cast_value(row, pa.struct(source_table.schema))
            for row in new_rows_by_feed[feed]
        ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{feed}.parquet")
    return unreadable_deliveries


def _parse_raw_file(feed: str, file_name: str, content: str, **_) -> list[dict]:
    if feed.startswith("bulk_"):
        return [{"line": line} for line in re.findall("[^\r\n]+", content)]
    if feed.startswith("paged_"):
        return json.loads(content).get(feed.removeprefix("paged_")) or []
    order_id = file_name.removesuffix(".json")
    return [
        {"body": content, "request_order_id": order_id if order_id.isdigit() else None}
    ]


def _cast_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _cast_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_cast_value(element, data_type.value_type) for element in value]
    return (
        str(value)
        if data_type == pa.string()
        else int(value) if data_type == pa.int64() else value
    )
