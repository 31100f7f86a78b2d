"""SQL snippets used by the table builders to map source fields to columns."""


def camel_case(column: str) -> str:
    """Convert a column name to the camelCase of bulk exports: `updated_at` to `updatedAt`."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def extract_gid_id(gid: str) -> str:
    """The plain id at the end of a path such as `gid://shop/Order/123`; null if it is empty."""
    return f"if({gid} != '', substring_index({gid}, '/', -1), NULL)"


def shop_amount(price_set: str) -> str:
    """Return the field path of a bulk price set's amount in the store's currency."""
    return f"{price_set}.shopMoney.amount"


def to_json_array(array_expr: str) -> str:
    """Return SQL that serialises an array as compact JSON; a null array becomes `[]`."""
    return f"coalesce(to_json({array_expr}), '[]')"


def first_non_empty(preferred: str, fallback: str) -> str:
    """Return SQL for `preferred`, or for the unmodified `fallback` if it is null or empty."""
    return f"if({preferred} != '', {preferred}, {fallback})"


def sql_string_literal(text: str) -> str:
    """Escape and quote arbitrary text, such as a settings key, as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
