"""Expressions over structs and arrays of structs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_element_fields(array: str, *fields: str) -> Column:
    """Project an array of structs to `fields`, so that the Parquet scan prunes the others."""
    return F.expr(f"arrays_zip({', '.join(f'{array}.{field}' for field in fields)})")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in the given order; null counts as false."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the sorted names of fields that differ in two structs, using null-safe equality."""
    return true_condition_names(
        {
            field: F.expr(f"NOT {left}.{field} <=> {right}.{field}")
            for field in sorted(fields)
        }
    )
