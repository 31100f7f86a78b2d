"""Strict parsing of JSON objects.

`from_json` alone is too permissive for a load that must reject truncated transfers: it returns the
fields parsed before the truncation and ignores anything after the first value. Each text is
therefore wrapped as the first element of an array whose second element is an end sentinel. The
sentinel is in that position only if the text is exactly one complete value, and its key is random
so that the input cannot spoof it.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '__error')"
)

_END_SENTINEL = f"__end_{secrets.token_hex(8)}"
_CONTENT = "get(frame.__texts, 0)"
_IS_FULLY_PARSED = f"""(
    frame.__error IS NULL AND size(frame.__texts) = 2
    AND {_CONTENT} IS NOT NULL AND get(frame.__texts, 1).{_END_SENTINEL}
) IS TRUE"""

# Group 1 is everything up to the next number outside a JSON string; group 2 is that number.
_NEXT_BARE_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_POSSIBLE_BARE_FRACTION = r":\s*+(?:-0|-?\d++[.eE])"
_ESCAPED_LETTER = r"\\u00[4-7]"


def with_object(rows: DataFrame, text: str, schema: StructType, name: str) -> DataFrame:
    """Parse `text` with `schema` into the struct column `name`; null unless it is one JSON object.

    Text that matches the schema is parsed once. If a field has an unexpected type, the text is
    parsed again as a variant, which nulls only that field.
    """
    variant_sql = f"try_variant_get(try_parse_json({text}), '$', '{_schema_with_sentinel(schema)}')"
    document_sql = f"""CASE
        WHEN {_IS_FULLY_PARSED} THEN {_CONTENT}
        WHEN {_is_json_object(text)} THEN coalesce({variant_sql}, {_CONTENT})
    END"""
    # Catalyst inlines a projected column's expression into every filter that references it.
    # Generator output is never inlined, so using explode limits this to one parse per row.
    parsed_sql = f"explode(transform({_parse_wrapped_json(text, schema)}, frame -> {document_sql}))"
    return rows.selectExpr("*", f"{parsed_sql} AS {name}")


def may_escape_keys(text: str) -> str:
    """Return a SQL predicate for possible Unicode-escaped keys, which a substring search misses."""
    return rf"contains({text}, r'\u00') AND {text} RLIKE r'{_ESCAPED_LETTER}'"


def has_key(text: str, document: str, path: str, has_escapes: str) -> str:
    """Return a SQL predicate for whether the parsed object has the dotted `path`, even if null.

    `has_escapes` is a column computed with `may_escape_keys`. The first condition needs only the
    raw text, so filtering on the result skips parsing for rows that cannot contain the key. Keys
    are listed only when the parsed field is null.
    """
    parent_path, _, key = path.rpartition(".")
    parent_json = f"get_json_object({text}, '$.{parent_path}')" if parent_path else text
    prefilter = f"""({has_escapes} OR contains({text}, '{key}"'))"""
    key_exists = f"array_contains(json_object_keys({parent_json}), '{key}') IS TRUE"
    return f"{prefilter} AND {document} IS NOT NULL AND ({document}.{path} IS NOT NULL OR {key_exists})"


def quote_json_numbers(text: Column) -> Column:
    """Quote bare numbers in JSON text so that `1.10` is read verbatim rather than as 1.1."""
    quoted = F.regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"')
    return F.when(text.rlike(_POSSIBLE_BARE_FRACTION), quoted).otherwise(text)


def _schema_with_sentinel(schema: StructType) -> str:
    return StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    ).simpleString()


def _parse_wrapped_json(text: str, schema: StructType) -> str:
    """Return SQL for the parsed wrapper as a one-element array, so that a lambda can bind it."""
    wrapped_json = (
        f"""concat('{{"__texts":[', {text}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    )
    wrapper_schema = f"__texts array<{_schema_with_sentinel(schema)}>, __error string"
    return (
        f"array(from_json({wrapped_json}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS}))"
    )


def _is_json_object(text: str) -> str:
    return f"exists({_parse_wrapped_json(text, StructType())}, frame -> {_IS_FULLY_PARSED})"
