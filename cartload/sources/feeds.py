"""The store's feeds: one Parquet table per feed, holding every delivery as it was received."""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from cartload.files import HadoopFileSystem
from cartload.functions.documents import has_key, may_escape_keys, with_object
from cartload.schemas import struct_of
from cartload.session import materialized
from cartload.settings import Settings, read_settings
from cartload.sources.schemas import MALFORMED_PAGES_SCHEMA, FEED_SCHEMAS, TEXT_FEEDS

# Jobs collect a few values per run to the driver. This limit allows 27 years of ten runs a day.
MAX_RUNS = 100_000

# A (batch_id, feed) pair.
Delivery = tuple[int, str]

_KIND_COLUMN = "line_kind"
_LATE_MARKER_PATTERN = re.compile(r"(-?\d+)-(\w+)-\w+")
_INITIAL_EXPORTS_TO_SCAN = 3
_ROW_GROUP_BYTES = 128 * 2**20
_SMALL_INPUT_BYTES = 200 * 2**10


class Feeds:
    """Access to the feed tables at `<folder>/<feed>.parquet`, optionally filtered by batch ID.

    If `settings` is omitted, the store's settings are read from the same folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_ids: tuple[int, ...] | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.batch_ids = batch_ids
        self.settings = settings or read_settings(spark, folder)

    def only(self, batch_ids: Iterable[int]) -> "Feeds":
        return Feeds(self.spark, self.folder, tuple(batch_ids), self.settings)

    def path(self, feed: str) -> str:
        """Return the feed's path: a Parquet file or a folder, optionally partitioned by `batch_id`."""
        return f"{self.folder}/{feed}.parquet"

    def read(self, feed: str) -> DataFrame:
        return self._own(
            self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(self.path(feed))
        )

    def ingested(self, feed: str) -> set[int]:
        """Return the batch IDs ingested into the feed by listing partitions, without opening files."""
        names = HadoopFileSystem(self.spark, self.folder).names(self.path(feed))
        return {
            int(name.partition("=")[2])
            for name in names
            if name.startswith("batch_id=")
        }

    def mark_late(self, run: int, feed: str) -> None:
        """Write a marker telling jobs that already read the run that a late delivery is coming."""
        marker_path = f"{self.folder}/_late/{run}-{feed}-{uuid.uuid4().hex}"
        HadoopFileSystem(self.spark, self.folder).publish_text(marker_path, "")

    def late_deliveries(self) -> dict[str, Delivery]:
        """Return the deliveries that arrived after their run was recorded, keyed by marker name."""
        names = HadoopFileSystem(self.spark, self.folder).names(f"{self.folder}/_late")
        matches = filter(None, map(_LATE_MARKER_PATTERN.fullmatch, names))
        selected = (
            m for m in matches if self.batch_ids is None or int(m[1]) in self.batch_ids
        )
        return {m[0]: (int(m[1]), m[2]) for m in selected}

    def faulty_pages(self) -> DataFrame:
        """Return the malformed pages that were skipped when salvaged runs were ingested."""
        paths = [self.path("faulty_pages")] if self.ingested("faulty_pages") else []
        return self._own(self.spark.read.schema(MALFORMED_PAGES_SCHEMA).parquet(*paths))

    def incomplete_deliveries(self) -> set[Delivery]:
        """Return the deliveries missing a page; a record's absence from them does not imply deletion."""
        return (
            collect_deliveries(self.faulty_pages())
            if self.ingested("faulty_pages")
            else set()
        )

    def spread(self, feed: str) -> DataFrame:
        """Read a feed for work that costs far more than the scan, such as parsing or wide writes.

        Each Parquet row group is read by a single task. A feed with too few row groups to use half
        of the cores is first repartitioned across all cores; a larger feed is not shuffled. If the
        feed is partitioned by `batch_id`, only the selected partitions count toward its size.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        df = self.read(feed)
        num_files, size = self._extent(feed)
        row_groups = max(num_files, size // _ROW_GROUP_BYTES)
        return (
            df.repartition(num_cores)
            if size > _SMALL_INPUT_BYTES and 2 * row_groups < num_cores
            else df
        )

    def complete_exports(self, feed: str, row_condition: str) -> list[int]:
        """Return sorted batch IDs of exports with a `row_condition` match and no malformed lines."""
        complete_expr = F.expr(f"bool_or({row_condition}) AND NOT bool_or(malformed)")
        completeness = collect_by_run(
            self.parsed(feed, "id").groupBy("batch_id").agg(complete_expr)
        )
        return [
            batch_id for batch_id, is_complete in completeness.items() if is_complete
        ]

    def newest_complete_export(self, feed: str, row_condition: str) -> list[int]:
        """Return the latest of `complete_exports`, if any, without parsing the feed's full history."""
        candidate_ids = collect_batch_ids(self.read(feed))
        scan_count = _INITIAL_EXPORTS_TO_SCAN
        while candidate_ids:
            if complete_ids := self.only(candidate_ids[-scan_count:]).complete_exports(
                feed, row_condition
            ):
                return complete_ids[-1:]
            candidate_ids = candidate_ids[:-scan_count]
            scan_count = 4 * scan_count
        return []

    def parsed(self, feed: str, *fields: str) -> DataFrame:
        """Read a text feed and parse its JSON; see `parse_json_feed`."""
        return parse_json_feed(self.spread(feed), feed, *fields)

    def parsed_once(self, feed: str) -> AbstractContextManager[DataFrame]:
        """Materialize the parsed feed for the duration of a `with` block, partitioned by line kind.

        Partition pruning then limits `parse_export_lines` and `malformed_texts` to the kind they need.
        """
        kinds = {"malformed": "malformed", **TEXT_FEEDS[feed].kinds}
        cases = " ".join(
            f"WHEN {condition} THEN '{kind}'" for kind, condition in kinds.items()
        )
        classified_df = self.parsed(feed).selectExpr(
            "*", f"CASE {cases} ELSE 'other' END AS {_KIND_COLUMN}"
        )
        return materialized(self.spark, classified_df, _KIND_COLUMN)

    def _extent(self, feed: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the files that `read` scans."""
        paths = [self.path(feed)]
        if self.batch_ids is not None and (ingested_ids := self.ingested(feed)):
            paths = [
                f"{paths[0]}/batch_id={run}"
                for run in ingested_ids.intersection(self.batch_ids)
            ]
        path_stats = list(map(HadoopFileSystem(self.spark, self.folder).extent, paths))
        return sum(num_files for num_files, _ in path_stats), sum(
            size for _, size in path_stats
        )

    def _own(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.batch_ids is None
            else rows.filter(batch_id_filter(self.batch_ids))
        )


def parse_json_feed(rows: DataFrame, feed: str, *fields: str) -> DataFrame:
    """Parse the JSON column of a batch or streaming DataFrame into the feed's declared fields.

    No rows are dropped. `well_formed` flags text that is exactly one JSON object and `malformed`
    flags any other non-empty text. The feed's key flags distinguish a null value from a missing
    key. Pass `fields`, as dotted paths within a record, to skip parsing all other fields. Already
    parsed input is returned unchanged, so several builders can share one parsed DataFrame.
    """
    feed_spec = TEXT_FEEDS[feed]
    text_col = feed_spec.column
    if text_col not in rows.columns:
        return rows
    schema = struct_of(feed_spec.schema)
    if fields:
        prefix = f"{feed_spec.array}." if feed_spec.array else ""
        paths = [*(prefix + field for field in fields), *feed_spec.key_flags.values()]
        schema = _prune_schema(schema, [path.split(".") for path in paths])
    key_flags = feed_spec.key_flags.items()
    flagged_df = rows.selectExpr("*", f"{may_escape_keys(text_col)} AS _escaped")
    return with_object(flagged_df, text_col, schema, "_record").selectExpr(
        *(column for column in rows.columns if column != text_col),
        "_record IS NOT NULL AS well_formed",
        f"_record IS NULL AND coalesce({text_col}, '') != '' AS malformed",
        *(
            f"{has_key(text_col, '_record', key, '_escaped')} AS {flag}"
            for flag, key in key_flags
        ),
        *(f"_record.{name}" for name in schema.names),
    )


def parse_export_lines(
    export_df: DataFrame, feed: str, kind: str, *fields: str
) -> DataFrame:
    """Return the export lines of the given `kind`, parsed with `parse_json_feed`."""
    if _KIND_COLUMN in export_df.columns:
        return export_df.filter(F.col(_KIND_COLUMN) == kind)
    return parse_json_feed(export_df, feed, *fields).filter(
        TEXT_FEEDS[feed].kinds[kind]
    )


def malformed_texts(rows: DataFrame, feed: str) -> DataFrame:
    """Return the rows whose text is neither empty nor one JSON object, without extracting fields."""
    text_col = TEXT_FEEDS[feed].column
    if text_col not in rows.columns:
        return rows.filter(
            f"{_KIND_COLUMN} = 'malformed'"
            if _KIND_COLUMN in rows.columns
            else "malformed"
        )
    checked_df = with_object(
        rows.filter(F.col(text_col) != ""), text_col, StructType(), "_object"
    )
    return checked_df.filter("_object IS NULL").drop("_object")


def batch_id_filter(batch_ids: Iterable[int]) -> Column:
    """Build a `batch_id` predicate that can be pushed down to the Parquet scan."""
    id_list = ", ".join(str(int(batch_id)) for batch_id in sorted(batch_ids))
    return F.expr(f"batch_id IN ({id_list})" if id_list else "false")


def collect_by_run(rows: DataFrame) -> dict:
    """Collect (`batch_id`, value) rows, at most one per run, into a dict ordered by batch ID."""
    pairs = rows.orderBy("batch_id").limit(MAX_RUNS + 1).collect()
    if len(pairs) > MAX_RUNS:
        raise ValueError(
            f"More than {MAX_RUNS} runs at once; name the runs and work in parts."
        )
    return dict(pairs)


def collect_batch_ids(rows: DataFrame) -> list[int]:
    """Collect the distinct batch IDs in `rows`, in ascending order."""
    return list(collect_by_run(rows.groupBy("batch_id").count()))


def collect_deliveries(rows: DataFrame) -> set[Delivery]:
    """Collect the distinct (`batch_id`, `feed`) pairs in `rows`."""
    feeds_by_run = collect_by_run(rows.groupBy("batch_id").agg(F.collect_set("feed")))
    return {(run, feed) for run in feeds_by_run for feed in feeds_by_run[run]}


def _prune_schema(data_type: DataType, paths: Sequence[Sequence[str]]) -> DataType:
    if not all(paths):
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    fields = []
    for name in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == name]
        fields.append(
            StructField(name, _prune_schema(data_type[name].dataType, child_paths))
        )
    return StructType(fields)
