"""Normalisation of user-entered text such as discount codes, tags and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def filled(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def label(text: Column | str) -> Column:
    """Trim and lower-case a tag, address or marketing value; null if the result is empty."""
    return filled(F.lower(F.trim(text)))


def discount_code(text: Column | str) -> Column:
    """Trim and upper-case a discount code; null if the result is empty."""
    return filled(F.upper(F.trim(text)))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.regexp_extract(url, "^[^?#]*", 0)


def get_query_parameter(url: Column | str, name: str) -> Column:
    """Return the first value of the query parameter `name`, still URL-encoded; empty if absent."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return F.regexp_extract(query, rf"(?:^|&)\Q{name}\E(?:=([^&]*))?(?:&|\z)", 1)


def safe_url_decode(value: Column) -> Column:
    """URL-decode a query parameter as UTF-8, or return it unchanged if any escape is invalid."""
    # Spark decodes invalid UTF-8 bytes to the replacement character. Mask those already in the
    # input, so that any found after decoding indicate invalid bytes.
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_invalid = value.rlike(_INVALID_ESCAPE_PATTERN) | F.try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return F.when(is_invalid, value).otherwise(F.try_url_decode(value))
