"""Parsing of the feeds' numeric and timestamp strings into typed values.

Spark's casts accept more than the feed formats allow (`NaN`, `1.5d`, a timestamp without an
offset), so strings are validated against a regex first. Unparseable values become null and never
fail a job. Each parser takes a field path or any other SQL expression of string type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
HIGH_PRECISION_TYPE = "decimal(37,18)"

# A decimal number with an optional exponent, and an ISO 8601 timestamp with `Z` or an offset.
NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
TIMESTAMP_PATTERN = (
    r"^ *\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?) *\z"
)


def safe_cast_sql(expr: str, data_type: str) -> str:
    """Return SQL that casts the string expression `expr` to `data_type`; null if it is invalid."""
    cast_sql = f"try_cast({expr} AS {data_type})"
    if data_type == "timestamp":
        return f"if({expr} RLIKE r'{TIMESTAMP_PATTERN}', {cast_sql}, NULL)"
    if data_type == "double" or data_type.startswith("decimal"):
        return f"if({expr} RLIKE r'{NUMBER_PATTERN}', {cast_sql}, NULL)"
    if data_type == "bigint":
        decimal_sql = safe_cast_sql(expr, HIGH_PRECISION_TYPE)
        return f"coalesce({cast_sql}, if({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS bigint), NULL))"
    return cast_sql


def parse_timestamp(expr: str) -> Column:
    """Parse an ISO 8601 timestamp, applying its UTC offset."""
    return F.expr(safe_cast_sql(expr, "timestamp"))


def number(expr: str) -> Column:
    return F.expr(safe_cast_sql(expr, "double"))


def parse_integer(expr: str) -> Column:
    """Parse an integer in any notation (`12`, `12.0`, `1.2e1`); null for fractional values."""
    return F.expr(safe_cast_sql(expr, "bigint"))


def exact(expr: str) -> Column:
    """Parse a number as a high-precision decimal, without rounding to cents."""
    return F.expr(safe_cast_sql(expr, HIGH_PRECISION_TYPE))


def parse_money(expr: str) -> Column:
    """Parse an amount, rounding half up to cents so that sums are exact in any order."""
    return F.expr(safe_cast_sql(expr, MONEY_TYPE))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def sum_quantity(quantity: Column | str) -> Column:
    """Sum the non-null quantities in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def log_scaled(value: Column | str) -> Column:
    """Return `ln(1 + value)`, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
