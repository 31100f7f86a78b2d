"""Build payment transactions from per-order API responses."""

from pyspark.sql import DataFrame

from cartload.functions.values import safe_cast_sql, parse_integer
from cartload.operators.conform import conform_to_schema
from cartload.operators.joins import lookup
from cartload.operators.nesting import explode_with_position
from cartload.operators.versions import latest
from cartload.schemas import table_schema
from cartload.sources.feeds import parse_json_feed

IS_ATTEMPT = "kind IN ('sale', 'authorization')"
IS_FAILURE = "status IN ('failure', 'error')"

# Target column -> source expression; unlisted columns use the same-named field. Despite its name,
# `card_last4` holds the full masked card number.
TRANSACTION_MAPPING = {
    "order_id": safe_cast_sql("order_id", "bigint"),
    "card_brand": "payment_details.credit_card_company",
    "card_last4": "payment_details.credit_card_number",
    "payment_method": "payment_details.payment_method_name",
    "parent_id": safe_cast_sql("parent_id", "bigint"),
}

_REQUEST_KEY = ["batch_id", "request_order_id"]


def transaction_records(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per transaction, with `transaction_id` and `fields` (default: all)."""
    return _explode_transactions(_parse_responses(responses, fields))


def requested_transactions(
    responses: DataFrame, order_records: DataFrame, *fields: str
) -> DataFrame:
    """Join each order record to the transactions in its run's latest response, with `order_name`.

    Duplicate order records produce duplicate transactions. Unmatched responses are ignored.
    """
    valid_responses = _parse_responses(responses, fields).filter("well_formed")
    latest_responses = latest(
        valid_responses.select(*_REQUEST_KEY, "seq", "transactions"),
        _REQUEST_KEY,
        ["seq"],
    )
    requests = order_records.selectExpr(
        "batch_id", "id AS request_order_id", "name AS order_name"
    )
    return _explode_transactions(lookup(requests, latest_responses, _REQUEST_KEY))


def transactions(responses: DataFrame, order_records: DataFrame) -> DataFrame:
    """Return the `transactions` rows for the given order records, regardless of transaction age."""
    records = requested_transactions(responses, order_records)
    return conform_to_schema(records, table_schema("transactions"), TRANSACTION_MAPPING)


def _parse_responses(responses: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return parse_json_feed(
        responses, "order_transactions", *(("id", *fields) if fields else ())
    )


def _explode_transactions(parsed_responses: DataFrame) -> DataFrame:
    records = explode_with_position(parsed_responses, "transactions", "element").select(
        "*", "element.*"
    )
    return records.withColumn("transaction_id", parse_integer("id")).drop(
        "id", "element", "well_formed", "malformed"
    )
