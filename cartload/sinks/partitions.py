"""SQL expressions that assign rows to table partitions.

IDs and timestamps increase as a store grows, so a day's changes touch only a few recent ranges.
"""

from cartload.settings import Settings

# Maximum number of partitions in a keyed table. Higher ranges wrap around to the first partition.
MAX_PARTITIONS = 1_024


def id_range_partition(id_sql: str, settings: Settings) -> str:
    """Partition by numeric ID range, casting strings. Non-numeric IDs share one partition."""
    return f"try_cast({id_sql} AS BIGINT) DIV {settings.ids_per_partition}"


def run_id_range_partition(id_sql: str, settings: Settings) -> str:
    """Partition by run and ID range, for rows that are only matched within the same run."""
    return f"31 * batch_id + nvl({id_range_partition(id_sql, settings)}, 0)"


def day_range_partition(days_sql: str, settings: Settings) -> str:
    """Partition by date range, given an expression for days since the Unix epoch."""
    return f"({days_sql}) DIV {settings.days_per_partition}"
