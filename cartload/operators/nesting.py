"""Flattening of the nested child arrays in paginated records."""

from pyspark.sql import DataFrame


def explode_with_position(
    df: DataFrame, array_col: str, element_col: str, position_col: str = "position"
) -> DataFrame:
    """Explode `array_col` into one row per element, as `element_col`, with its 0-based position.

    The parent's other columns are repeated. A null or empty array produces no rows.
    """
    return df.selectExpr(
        "*", f"posexplode({array_col}) AS ({position_col}, {element_col})"
    ).drop(array_col)
