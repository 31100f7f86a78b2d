"""Test helpers for building small input feeds and comparing results."""

import gzip
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartload.definitions import SqlDefinitions
from cartload.schemas import struct_of
from cartload.sources.schemas import FEED_SCHEMAS, RAW_SCHEMAS, TEXT_FEEDS

DEFINITIONS = SqlDefinitions()
INPUT_SCHEMAS = FEED_SCHEMAS | RAW_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO timestamp. Omit the offset, since results are compared as naive UTC."""
    return datetime.fromisoformat(text)


def run(batch_id: int, mode: str, as_of: str) -> dict:
    return {
        "batch_id": batch_id,
        "run_mode": mode,
        "as_of": at(as_of).replace(tzinfo=UTC),
    }


def texts(batch_id: int, *documents: dict | str | None, **columns) -> list[dict]:
    """Build text feed rows, serializing dicts as JSON and passing other values through."""
    return [
        {
            "batch_id": batch_id,
            "text": json.dumps(doc) if isinstance(doc, dict) else doc,
            **columns,
        }
        for doc in documents
    ]


def raw_files(*files: tuple) -> list[dict]:
    columns = ("file_id", "batch_id", "feed", "file_name", "content")
    return [dict(zip(columns, file)) for file in files]


def page(key: str, *ids: int) -> str:
    return json.dumps({key: [{"id": record_id} for record_id in ids]}, indent=1)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        content = text.encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that reading them inside the `with` block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"corrupted")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def build_feed_table(feed: str, rows: list[dict], first_seq: int = 1) -> pa.Table:
    """Build a table with the feed's schema. By default, `seq` increments and `batch_id` is 1."""
    feed_rows = [
        {"seq": seq, "batch_id": 1, **row} for seq, row in enumerate(rows, first_seq)
    ]
    if feed in TEXT_FEEDS:
        feed_rows = [{**row, TEXT_FEEDS[feed].column: row["text"]} for row in feed_rows]
    return pa.Table.from_pylist(
        feed_rows, to_arrow_schema(struct_of(INPUT_SCHEMAS[feed]))
    )


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write one Parquet file per input feed. Omitted feeds are written as empty tables."""
    for feed in INPUT_SCHEMAS:
        pq.write_table(
            build_feed_table(feed, feeds.get(feed, [])), folder / f"{feed}.parquet"
        )
    return str(folder)


def plain(value):
    """Normalize for comparison: naive UTC datetimes, tuples, floats to 10 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return plain(list(value.values())) if isinstance(value, dict) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or only the given ones, as normalized tuples sorted with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = map(plain, table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the folder's Parquet files and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], list(
            plain(result.fetchall())
        )


def select(
    folder: str, definition: str, columns: str, clauses: str = ""
) -> list[tuple]:
    """Query one of the SQL definitions in DuckDB and return the rows."""
    return run_sql(
        folder, f"SELECT {columns} FROM ({DEFINITIONS.statement(definition)}) {clauses}"
    )[1]


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    columns, expected_rows = run_sql(folder, statement)
    assert df.columns == columns
    actual = Counter(collect_sorted_rows(df))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}\nlost: {list(expected - actual)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
