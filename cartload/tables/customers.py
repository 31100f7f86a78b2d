"""Build the customers table from paged customer records."""

from pyspark.sql import DataFrame

from cartload.operators.conform import conform_to_schema
from cartload.schemas import table_schema

# Target column -> source field, for columns whose source has a different name.
_COLUMN_MAPPING = {
    "customer_id": "id",
    "buyer_accepts_marketing": "accepts_marketing",
    "email_marketing_state": "email_marketing_consent.state",
    "sms_marketing_state": "sms_marketing_consent.state",
}


def customers(records: DataFrame) -> DataFrame:
    """Return one `customers` row per record, flattening marketing consent and default address."""
    return conform_to_schema(
        records,
        table_schema("customers"),
        _COLUMN_MAPPING,
        lambda column: column.replace("default_", "default_address."),
    )
