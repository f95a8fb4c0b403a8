"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert expressions to a name-to-column mapping for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def comma_separated(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, columns))


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"`{column}` IS NOT NULL" for column in columns) + ")"


def holds(condition: str) -> str:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def only_if(condition: str, value: str) -> str:
    """Return `value` when the condition is true, otherwise null."""
    return f"if({condition}, {value}, NULL)"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in the given order."""
    labels = ", ".join(
        only_if(condition, quoted(label)) for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def explode_labelled_rows(
    label_column: str, fields_by_label: Mapping[str, Mapping[str, str]]
) -> str:
    """Build a SQL generator that unpivots each row into one row per label, with the given fields."""
    structs = (
        f"struct({quoted(label)} AS {label_column}, "
        + ", ".join(f"{value} AS {field}" for field, value in fields.items())
        + ")"
        for label, fields in fields_by_label.items()
    )
    return f"inline(array({', '.join(structs)}))"
