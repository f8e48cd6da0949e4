"""Resolve columns by name in decoded files. Each file has its own ``header``, an array of column
names that is null if the file is unreadable."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    size,
    when,
)


class Field(NamedTuple):
    """A column to load and its accepted header names, in order of preference."""

    name: str
    headers: Sequence[str]
    type: str = "string"
    required: bool = True


def field_index(field: Field) -> Column:
    """Return the 0-based index of the field's first exact header match, or null if there is none."""
    positions = [
        nullif(array_position("header", header), lit(0)) for header in field.headers
    ]
    return (coalesce(*positions) - 1).cast("int")


def missing_headers(fields: Iterable[Field]) -> Column:
    """Return an array of the required headers missing from a file, or null if it is unreadable."""
    missing = [
        when(field_index(field).isNull(), field.headers[0])
        for field in fields
        if field.required
    ]
    return when(col("header").isNotNull(), array_compact(array(*missing)))


def file_status(missing: Column) -> Column:
    """Map the result of ``missing_headers`` to ``unreadable``, ``missing_header`` or ``ok``."""
    status = when(missing.isNull(), "unreadable").when(
        size(missing) > 0, "missing_header"
    )
    return status.otherwise("ok")
